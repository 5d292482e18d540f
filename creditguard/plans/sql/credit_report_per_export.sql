-- One credit report per export file, as of the file's cut-off time.
WITH inv AS (SELECT p.export_id, f.exported_at, p.customer_id, p.due_date, p.amount
             FROM ({{parsed_export_lines}}) p JOIN export_files f USING (export_id) WHERE p.valid),
lim_rows AS (SELECT line_no, customer_id, credit_limit FROM ({{parsed_limit_lines}})
             WHERE customer_id IS NOT NULL AND credit_limit IS NOT NULL),
m AS (
  SELECT export_id, exported_at, customer_id, sum(amount) AS total_open,
         sum(CASE WHEN amount >= 0 AND due_date <= CAST(exported_at AS DATE) THEN amount ELSE 0 END) AS total_due,
         min(CASE WHEN amount > 0 THEN due_date END) AS oldest
  FROM inv GROUP BY export_id, exported_at, customer_id
), lim AS (
  SELECT customer_id, arg_max(credit_limit, line_no) AS lim FROM lim_rows GROUP BY customer_id
), r AS (
  SELECT m.export_id, m.customer_id AS KdNr,
         CASE WHEN total_open = 0 THEN NULL
              ELSE CAST(printf('%.2f', CAST(total_due AS DOUBLE) / CAST(total_open AS DOUBLE)) AS DOUBLE) + 0.0 END
           AS Due_In_Percent_Of_Total,
         CAST(greatest(coalesce(date_diff('day', oldest, CAST(exported_at AS DATE)), 0), 0) AS INTEGER) AS Oldest_Invoice,
         CASE WHEN lim IS NULL OR lim = 0 THEN -10.0
              ELSE CAST(printf('%.2f', CAST(total_open AS DOUBLE) / CAST(lim AS DOUBLE)) AS DOUBLE) + 0.0 END
           AS Credit_Limit_Exhaustion,
         CAST(CASE WHEN lim IS NULL OR lim = 0 THEN -10 ELSE lim END AS BIGINT) AS Credit_Limit,
         CAST(total_open AS DECIMAL(28,2)) AS Total_Open,
         CAST(total_due AS DECIMAL(28,2)) AS Total_Due,
         exported_at AS Import_Date
  FROM m LEFT JOIN lim USING (customer_id)
)
SELECT *, CAST(CASE WHEN Credit_Limit_Exhaustion > 1.2
                     OR (Oldest_Invoice > 30 AND coalesce(Due_In_Percent_Of_Total > 0.3, false))
               THEN 1 ELSE 0 END AS INTEGER) AS Blocked
FROM r
