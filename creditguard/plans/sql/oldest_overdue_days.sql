-- Days overdue per debtor on 2026-06-30.
SELECT customer_id,
       CAST(greatest(coalesce(date_diff('day', min(CASE WHEN amount > 0 THEN due_date END), DATE '2026-06-30'), 0), 0)
            AS INTEGER) AS Oldest_Invoice
FROM open_items GROUP BY customer_id
