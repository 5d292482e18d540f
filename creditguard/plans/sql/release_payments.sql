-- The report of every blocked debtor after each of its payments; the first that doesn't block releases it.
WITH report AS ({{credit_report}}),
blocked AS (SELECT * FROM report WHERE Blocked = 1),
lim AS (SELECT customer_id, arg_max(credit_limit, line_no) AS lim FROM credit_limits GROUP BY customer_id),
invoices AS (
  SELECT item_id, customer_id, due_date, amount, sum(amount) AS with_copies
  FROM open_items WHERE amount > 0 GROUP BY ALL
), paid AS (
  SELECT *, row_number() OVER w AS n, sum(amount) OVER w AS amount_to_pay, sum(with_copies) OVER w AS gone,
         coalesce(sum(CASE WHEN due_date <= DATE '2026-06-30' THEN with_copies ELSE 0 END) OVER w, 0) AS due_gone,
         lead(due_date) OVER (PARTITION BY customer_id ORDER BY due_date, item_id) AS oldest
  FROM invoices
  WINDOW w AS (PARTITION BY customer_id ORDER BY due_date, item_id ROWS UNBOUNDED PRECEDING)
), after AS (
  SELECT b.KdNr, n, item_id, amount_to_pay, b.Total_Open - gone AS open_after, b.Total_Due - due_gone AS due_after,
         coalesce(greatest(date_diff('day', oldest, DATE '2026-06-30'), 0), 0) AS days, lim
  FROM paid JOIN blocked b ON b.KdNr = paid.customer_id LEFT JOIN lim USING (customer_id)
), free AS (
  SELECT * FROM after
  WHERE NOT (coalesce(lim, 0) <> 0
             AND CAST(printf('%.2f', CAST(open_after AS DOUBLE) / CAST(CASE WHEN lim = 0 THEN 1 ELSE lim END AS DOUBLE)) AS DOUBLE) > 1.2)
    AND NOT (days > 30 AND open_after <> 0
             AND CAST(printf('%.2f', CAST(due_after AS DOUBLE) / CAST(CASE WHEN open_after = 0 THEN 1 ELSE open_after END AS DOUBLE)) AS DOUBLE) > 0.3)
)
SELECT KdNr, n AS invoices_to_pay, item_id AS last_item_id, CAST(amount_to_pay AS DECIMAL(28,2)) AS amount_to_pay,
       CAST(open_after AS DECIMAL(28,2)) AS open_after
FROM free QUALIFY row_number() OVER (PARTITION BY KdNr ORDER BY n) = 1
