-- Each debtor's most recent report row.
SELECT DISTINCT r.* FROM report_log r
JOIN (SELECT KdNr, max(Import_Date) AS Import_Date FROM report_log GROUP BY KdNr) l USING (KdNr, Import_Date)
