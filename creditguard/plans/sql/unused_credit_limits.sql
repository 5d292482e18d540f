-- Positive latest limits of debtors without open items.
SELECT customer_id, credit_limit FROM (
  SELECT customer_id, arg_max(credit_limit, line_no) AS credit_limit FROM credit_limits GROUP BY customer_id)
WHERE credit_limit > 0 AND customer_id NOT IN (SELECT customer_id FROM open_items)
