-- The last valid limit line per debtor.
SELECT customer_id, arg_max(credit_limit, line_no) AS credit_limit, max(line_no) AS line_no
FROM ({{parsed_limit_lines}}) WHERE customer_id IS NOT NULL AND credit_limit IS NOT NULL
GROUP BY customer_id
