-- Typed invoices from the valid data lines.
SELECT line_id, export_id, customer_id, customer_name, invoice_date, due_date, amount
FROM ({{parsed_export_lines}}) WHERE valid
