-- The status table after merging the run: run rows win, other debtors keep their latest stored row.
WITH run AS ({{credit_report}}),
prev AS (
  SELECT DISTINCT r.* FROM report_log r
  JOIN (SELECT KdNr, max(Import_Date) AS Import_Date FROM report_log GROUP BY KdNr) l USING (KdNr, Import_Date)
)
SELECT * FROM run
UNION ALL
SELECT * FROM prev WHERE KdNr NOT IN (SELECT KdNr FROM run)
