-- Invoices of one debtor and amount, dated at most three days apart.
WITH i AS (
  SELECT DISTINCT item_id, customer_id, amount, invoice_date FROM open_items
  WHERE amount > 0 AND invoice_date IS NOT NULL
)
SELECT a.item_id AS first_item_id, b.item_id AS second_item_id, a.customer_id, a.amount,
       CAST(abs(date_diff('day', a.invoice_date, b.invoice_date)) AS INTEGER) AS days_apart
FROM i a JOIN i b ON a.customer_id = b.customer_id AND a.amount = b.amount AND a.item_id < b.item_id
WHERE abs(date_diff('day', a.invoice_date, b.invoice_date)) <= 3
