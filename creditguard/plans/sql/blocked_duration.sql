-- Debtors blocked in their latest stored run: start and length of the current blocked streak.
WITH r AS (SELECT DISTINCT KdNr, Import_Date, Blocked FROM report_log),
d AS (SELECT KdNr, max(Import_Date) AS last_import, arg_max(Blocked, Import_Date) AS last_blocked,
             max(CASE WHEN Blocked = 0 THEN Import_Date END) AS last_clear
      FROM r GROUP BY KdNr)
SELECT d.KdNr, min(r.Import_Date) AS blocked_since, count(*) AS blocked_runs, d.last_import
FROM d JOIN r ON r.KdNr = d.KdNr AND (d.last_clear IS NULL OR r.Import_Date > d.last_clear)
WHERE d.last_blocked = 1
GROUP BY d.KdNr, d.last_import
