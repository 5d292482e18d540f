-- The limit on each debtor's highest line_no.
SELECT customer_id, arg_max(credit_limit, line_no) AS credit_limit, max(line_no) AS line_no
FROM credit_limits GROUP BY customer_id
