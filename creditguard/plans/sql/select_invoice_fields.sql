-- The five raw fields of each data line.
SELECT line_id, export_id, CAST(n_fields AS INTEGER) AS n_fields, amount_text, due_date_text, invoice_date_text,
       customer_name_text, customer_id_text
FROM ({{parsed_export_lines}})
