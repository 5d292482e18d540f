-- Export data lines (no header, not blank) with raw fields, typed values and validity.
WITH d AS (
  SELECT line_id, export_id, line_no, string_split(line, ';') AS f FROM export_lines
  WHERE line_no <> 1 AND NOT regexp_full_match(line, '\s*')
), t AS (
  SELECT line_id, export_id, line_no, len(f) AS n_fields,
         f[66] AS amount_text, f[69] AS due_date_text, f[70] AS invoice_date_text, f[76] AS customer_name_text,
         f[85] AS customer_id_text
  FROM d
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(replace(amount_text, '''', ''), '-?[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(replace(amount_text, '''', '') AS DECIMAL(18,2)) END AS amount,
         CASE WHEN regexp_full_match(due_date_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(due_date_text, '%d.%m.%Y') AS DATE) END AS due_date,
         CASE WHEN regexp_full_match(invoice_date_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(invoice_date_text, '%d.%m.%Y') AS DATE) END AS invoice_date,
         CASE WHEN regexp_full_match(replace(customer_id_text, '''', ''), '[0-9]+')
              THEN TRY_CAST(replace(customer_id_text, '''', '') AS BIGINT) END AS customer_id,
         coalesce(customer_name_text, '') AS customer_name
  FROM t
)
SELECT *, (n_fields >= 85 AND amount IS NOT NULL AND due_date IS NOT NULL AND invoice_date IS NOT NULL
           AND customer_id IS NOT NULL) AS valid
FROM typed
