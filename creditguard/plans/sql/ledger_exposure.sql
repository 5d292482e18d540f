-- Receivables exposure per company code on 2026-06-30.
SELECT ledger, count(*) AS items, count(DISTINCT customer_id) AS customers,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_open,
       CAST(sum(CASE WHEN amount >= 0 AND due_date <= DATE '2026-06-30' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS total_due,
       CAST(sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS credit_notes
FROM open_items GROUP BY ledger
