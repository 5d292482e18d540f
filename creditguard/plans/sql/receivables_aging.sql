-- Open balance per debtor by days past due on 2026-06-30.
SELECT customer_id,
       CAST(sum(CASE WHEN date_diff('day', due_date, DATE '2026-06-30') <= 0 THEN amount ELSE 0 END) AS DECIMAL(28,2))
         AS not_due,
       CAST(sum(CASE WHEN date_diff('day', due_date, DATE '2026-06-30') BETWEEN 1 AND 30 THEN amount ELSE 0 END)
         AS DECIMAL(28,2)) AS days_1_30,
       CAST(sum(CASE WHEN date_diff('day', due_date, DATE '2026-06-30') BETWEEN 31 AND 60 THEN amount ELSE 0 END)
         AS DECIMAL(28,2)) AS days_31_60,
       CAST(sum(CASE WHEN date_diff('day', due_date, DATE '2026-06-30') BETWEEN 61 AND 90 THEN amount ELSE 0 END)
         AS DECIMAL(28,2)) AS days_61_90,
       CAST(sum(CASE WHEN date_diff('day', due_date, DATE '2026-06-30') > 90 THEN amount ELSE 0 END) AS DECIMAL(28,2))
         AS over_90,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_open
FROM open_items GROUP BY customer_id
