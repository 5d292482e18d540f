-- The report rerun on every later day on which a debtor's measures can cross a threshold.
WITH now AS ({{credit_report}}),
candidates AS (
  SELECT DISTINCT customer_id, unnest([due_date, due_date + 31, DATE '2026-07-01']) AS today FROM open_items
), m AS (
  SELECT c.customer_id, CAST(c.today AS DATE) AS today, sum(i.amount) AS total_open,
         sum(CASE WHEN i.amount >= 0 AND i.due_date <= c.today THEN i.amount ELSE 0 END) AS total_due,
         min(CASE WHEN i.amount > 0 THEN i.due_date END) AS oldest
  FROM candidates c JOIN open_items i USING (customer_id)
  WHERE c.today > DATE '2026-06-30'
  GROUP BY ALL
), r AS (
  SELECT m.customer_id AS KdNr, today AS block_date,
         CAST(printf('%.2f', CAST(total_due AS DOUBLE) / CAST(total_open AS DOUBLE)) AS DOUBLE) + 0.0
           AS Due_In_Percent_Of_Total,
         CAST(greatest(date_diff('day', oldest, today), 0) AS INTEGER) AS Oldest_Invoice,
         CAST(total_open AS DECIMAL(28,2)) AS Total_Open, CAST(total_due AS DECIMAL(28,2)) AS Total_Due
  FROM m WHERE total_open <> 0
)
SELECT r.* FROM r JOIN now ON now.KdNr = r.KdNr AND now.Blocked = 0
WHERE r.Oldest_Invoice > 30 AND r.Due_In_Percent_Of_Total > 0.3
QUALIFY row_number() OVER (PARTITION BY r.KdNr ORDER BY block_date) = 1
