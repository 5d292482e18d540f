-- Limit lines without file headers and blank lines, with raw and typed fields.
WITH hdr AS (SELECT file_name, min(line_no) AS line_no FROM limit_lines GROUP BY file_name),
body AS (
  SELECT l.line_no, l.file_name, l.line, regexp_replace(l.line, '[ \t\r\n]+$', '') AS trimmed
  FROM limit_lines l ANTI JOIN hdr ON hdr.file_name = l.file_name AND hdr.line_no = l.line_no
), split AS (
  SELECT line_no, file_name, line, string_split(trimmed, ';') AS f FROM body WHERE trimmed <> ''
), raw AS (
  SELECT line_no, file_name, line, f[1] AS customer_text, f[2] AS limit_text FROM split
)
SELECT *,
       CASE WHEN regexp_full_match(customer_text, 'C?[0-9]+')
            THEN TRY_CAST(regexp_replace(customer_text, '^C', '') AS BIGINT) END AS customer_id,
       CASE WHEN regexp_full_match(replace(regexp_replace(limit_text, ',00$', ''), ' ', ''), '[0-9]+')
            THEN TRY_CAST(replace(regexp_replace(limit_text, ',00$', ''), ' ', '') AS BIGINT) END AS credit_limit
FROM raw
