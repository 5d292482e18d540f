-- The report columns without Blocked.
SELECT KdNr, Due_In_Percent_Of_Total, Oldest_Invoice, Credit_Limit_Exhaustion, Credit_Limit, Total_Open, Total_Due,
       Import_Date
FROM ({{credit_report}})
