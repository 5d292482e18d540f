-- The n-th invoice of a debtor and amount is cleared against the n-th credit note.
WITH once AS (SELECT DISTINCT item_id, customer_id, due_date, amount FROM open_items WHERE amount <> 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, amount ORDER BY due_date, item_id) AS place FROM once
)
SELECT i.customer_id, i.item_id AS invoice_id, n.item_id AS credit_note_id, i.amount
FROM ranked i JOIN ranked n ON n.customer_id = i.customer_id AND n.amount = -i.amount AND n.place = i.place
WHERE i.amount > 0
