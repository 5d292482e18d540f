-- Natural keys stored more than once.
SELECT KdNr, Import_Date, count(*) AS copies FROM report_log GROUP BY KdNr, Import_Date HAVING count(*) >= 2
