-- Each debtor's first limit assignment and every later line that changes the limit.
SELECT customer_id, line_no, previous_limit, credit_limit, changed_at FROM (
  SELECT customer_id, line_no, credit_limit, changed_at,
         lag(credit_limit) OVER (PARTITION BY customer_id ORDER BY line_no) AS previous_limit
  FROM credit_limits)
WHERE previous_limit IS NULL OR previous_limit <> credit_limit
