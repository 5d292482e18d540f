-- One summary row of the report.
SELECT count(*) AS customers,
       count(*) FILTER (WHERE Blocked = 1) AS blocked,
       count(*) FILTER (WHERE Credit_Limit_Exhaustion > 1.2) AS over_limit,
       count(*) FILTER (WHERE Oldest_Invoice > 30 AND Due_In_Percent_Of_Total > 0.3) AS overdue_rule,
       count(*) FILTER (WHERE Credit_Limit = -10) AS no_limit,
       count(*) FILTER (WHERE Total_Open < 0) AS negative_balance,
       CAST(coalesce(sum(Total_Open), 0) AS DECIMAL(38,2)) AS total_open,
       CAST(coalesce(sum(Total_Due), 0) AS DECIMAL(38,2)) AS total_due
FROM ({{credit_report}})
