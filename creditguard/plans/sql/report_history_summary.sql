-- Per stored run, over distinct rows.
SELECT Import_Date, count(*) AS customers, count(*) FILTER (WHERE Blocked = 1) AS blocked,
       CAST(sum(Total_Open) AS DECIMAL(38,2)) AS total_open, CAST(sum(Total_Due) AS DECIMAL(38,2)) AS total_due
FROM (SELECT DISTINCT * FROM report_log) GROUP BY Import_Date
