-- Each failing field of every invalid data line.
WITH p AS ({{parsed_export_lines}})
SELECT line_id, export_id, line_no, 'fields' AS field, CAST(n_fields AS VARCHAR) AS value FROM p WHERE n_fields < 85
UNION ALL SELECT line_id, export_id, line_no, 'amount', amount_text FROM p WHERE n_fields >= 85 AND amount IS NULL
UNION ALL SELECT line_id, export_id, line_no, 'due_date', due_date_text FROM p WHERE n_fields >= 85 AND due_date IS NULL
UNION ALL SELECT line_id, export_id, line_no, 'invoice_date', invoice_date_text FROM p
  WHERE n_fields >= 85 AND invoice_date IS NULL
UNION ALL SELECT line_id, export_id, line_no, 'customer_id', customer_id_text FROM p
  WHERE n_fields >= 85 AND customer_id IS NULL
