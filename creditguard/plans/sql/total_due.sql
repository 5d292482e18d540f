-- Due balance per debtor on 2026-06-30.
SELECT customer_id,
       CAST(sum(CASE WHEN amount >= 0 AND due_date <= DATE '2026-06-30' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS Total_Due
FROM open_items GROUP BY customer_id
