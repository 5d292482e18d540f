-- Items due on or before 2026-06-30.
SELECT item_id, customer_id, due_date, amount FROM open_items WHERE due_date <= DATE '2026-06-30'
