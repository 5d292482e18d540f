-- Blocked debtors for each combination of thresholds.
WITH r AS ({{credit_report}}),
e AS (SELECT unnest([1.0, 1.1, 1.2, 1.3, 1.5]) AS max_exhaustion),
s AS (SELECT unnest([0.2, 0.3, 0.4, 0.5]) AS max_due_share),
d AS (SELECT unnest([15, 30, 60, 90]) AS max_overdue_days),
g AS (SELECT CAST(max_exhaustion AS DOUBLE) AS max_exhaustion, CAST(max_due_share AS DOUBLE) AS max_due_share,
             CAST(max_overdue_days AS INTEGER) AS max_overdue_days FROM e, s, d)
SELECT g.max_exhaustion, g.max_due_share, g.max_overdue_days,
       (SELECT count(*) FROM r WHERE r.Credit_Limit_Exhaustion > g.max_exhaustion
            OR (r.Oldest_Invoice > g.max_overdue_days AND coalesce(r.Due_In_Percent_Of_Total > g.max_due_share, false)))
         AS blocked,
       (SELECT count(*) FROM r) AS customers
FROM g
