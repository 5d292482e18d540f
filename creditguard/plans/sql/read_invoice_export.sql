-- Export lines without headers, split on every ';'.
SELECT line_id, export_id, line_no, string_split(line, ';') AS fields FROM export_lines WHERE line_no <> 1
