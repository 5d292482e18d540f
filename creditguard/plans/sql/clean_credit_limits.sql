-- Typed limit lines.
SELECT line_no, customer_id, credit_limit FROM ({{parsed_limit_lines}})
WHERE customer_id IS NOT NULL AND credit_limit IS NOT NULL
