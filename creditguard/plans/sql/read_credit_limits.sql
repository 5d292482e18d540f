-- Limit lines split into raw debtor and limit text.
SELECT line_no, file_name, customer_text, limit_text FROM ({{parsed_limit_lines}})
