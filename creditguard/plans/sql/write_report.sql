-- The report history after appending the run: earlier rows unchanged plus the run's rows.
SELECT * FROM report_log
UNION ALL
SELECT * FROM ({{credit_report}})
