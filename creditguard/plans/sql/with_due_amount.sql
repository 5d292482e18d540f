-- Every open item with the amount due on 2026-06-30.
SELECT item_id, customer_id, due_date, amount,
       CAST(CASE WHEN amount >= 0 AND due_date <= DATE '2026-06-30' THEN amount ELSE 0 END AS DECIMAL(18,2)) AS due_amount
FROM open_items
