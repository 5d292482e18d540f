-- Net open balance per debtor.
SELECT customer_id, CAST(sum(amount) AS DECIMAL(28,2)) AS Total_Open FROM open_items GROUP BY customer_id
