-- Blocked debtors and the rule that fired.
SELECT KdNr, Credit_Limit_Exhaustion > 1.2 AS over_limit,
       coalesce(Oldest_Invoice > 30 AND Due_In_Percent_Of_Total > 0.3, false) AS overdue_rule,
       Total_Open, Total_Due, Credit_Limit
FROM ({{credit_report}}) WHERE Blocked = 1
