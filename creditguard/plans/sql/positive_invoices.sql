-- Real invoices only.
SELECT item_id, customer_id, due_date, amount FROM open_items WHERE amount > 0
