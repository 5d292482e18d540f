-- Limit lines that cannot be typed, as stored.
SELECT line_no, file_name, line FROM ({{parsed_limit_lines}})
WHERE customer_id IS NULL OR credit_limit IS NULL
