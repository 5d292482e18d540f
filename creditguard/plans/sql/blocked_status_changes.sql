-- Debtors whose Blocked status changes between the history and the new run.
WITH prev AS (
  SELECT DISTINCT r.KdNr, r.Blocked, r.Import_Date FROM report_log r
  JOIN (SELECT KdNr, max(Import_Date) AS Import_Date FROM report_log GROUP BY KdNr) l USING (KdNr, Import_Date)
), cur AS ({{credit_report}})
SELECT coalesce(prev.KdNr, cur.KdNr) AS KdNr, prev.Blocked AS previous_blocked, cur.Blocked AS current_blocked,
       prev.Import_Date AS previous_import,
       CASE WHEN cur.Blocked = 1 THEN 'blocked' ELSE 'released' END AS change
FROM prev FULL OUTER JOIN cur ON prev.KdNr = cur.KdNr
WHERE coalesce(prev.Blocked, 0) <> coalesce(cur.Blocked, 0)
