-- Data lines repeated within the same export file.
SELECT export_id, line, count(*) AS copies, CAST(min(line_no) AS INTEGER) AS first_line_no
FROM export_lines WHERE line_no <> 1 AND NOT regexp_full_match(line, '\s*')
GROUP BY export_id, line HAVING count(*) >= 2
