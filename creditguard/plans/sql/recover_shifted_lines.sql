-- Invalid lines read again with up to 40 more fields in the name; the first valid reading counts.
WITH bad AS (
  SELECT p.line_id, p.export_id, p.amount, p.due_date, p.invoice_date, string_split(l.line, ';') AS f
  FROM ({{parsed_export_lines}}) p JOIN export_lines l USING (line_id)
  WHERE NOT coalesce(p.valid, false) AND p.amount IS NOT NULL AND p.due_date IS NOT NULL AND p.invoice_date IS NOT NULL
), readings AS (
  SELECT *, unnest(range(1, 41)) AS k FROM bad
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(replace(f[85 + k], '''', ''), '[0-9]+')
                 THEN TRY_CAST(replace(f[85 + k], '''', '') AS BIGINT) END AS customer_id
  FROM readings
)
SELECT line_id, export_id, customer_id, array_to_string(f[76:76 + k], ';') AS customer_name,
       invoice_date, due_date, amount
FROM typed WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY k) = 1
