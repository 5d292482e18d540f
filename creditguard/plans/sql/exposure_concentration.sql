-- The largest balances up to the one with which 80 % of all positive balances are reached.
WITH b AS (
  SELECT customer_id AS KdNr, CAST(sum(amount) AS DECIMAL(28,2)) AS Total_Open FROM open_items
  GROUP BY customer_id HAVING sum(amount) > 0
), r AS (
  SELECT row_number() OVER w AS rank, KdNr, Total_Open, sum(Total_Open) OVER w AS running_open,
         sum(Total_Open) OVER () AS whole
  FROM b WINDOW w AS (ORDER BY Total_Open DESC, KdNr ROWS UNBOUNDED PRECEDING)
)
SELECT rank, KdNr, Total_Open, running_open, CAST(running_open AS DOUBLE) / CAST(whole AS DOUBLE) AS running_share
FROM r WHERE (running_open - Total_Open) * 10 < whole * 8
