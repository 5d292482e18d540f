-- Line counts by kind per export file.
WITH p AS ({{parsed_export_lines}}),
lines AS (SELECT export_id, count(*) AS lines,
                 count(*) FILTER (WHERE line_no <> 1 AND regexp_full_match(line, '\s*')) AS blank_lines
          FROM export_lines GROUP BY export_id),
kinds AS (SELECT export_id, count(*) FILTER (WHERE valid) AS valid_lines,
                 count(*) FILTER (WHERE NOT valid) AS invalid_lines FROM p GROUP BY export_id),
rep AS (SELECT d.export_id, count(*) AS repeated_lines
        FROM export_lines d
        WHERE d.line_no <> 1 AND NOT regexp_full_match(d.line, '\s*')
          AND EXISTS (SELECT 1 FROM export_lines e
                      WHERE e.export_id = d.export_id AND e.line = d.line AND e.line_no < d.line_no)
        GROUP BY d.export_id)
SELECT f.export_id, f.file_name,
       CAST(coalesce(lines.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(lines.blank_lines, 0) AS BIGINT) AS blank_lines,
       CAST(coalesce(kinds.valid_lines, 0) AS BIGINT) AS valid_lines,
       CAST(coalesce(kinds.invalid_lines, 0) AS BIGINT) AS invalid_lines,
       CAST(coalesce(rep.repeated_lines, 0) AS BIGINT) AS repeated_lines,
       coalesce(kinds.invalid_lines, 0) > 0 AS has_errors
FROM export_files f
LEFT JOIN lines USING (export_id) LEFT JOIN kinds USING (export_id) LEFT JOIN rep USING (export_id)
