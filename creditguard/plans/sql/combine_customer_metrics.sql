-- The five measures per invoiced debtor.
SELECT KdNr AS customer_id, Due_In_Percent_Of_Total, Oldest_Invoice, Credit_Limit_Exhaustion, Total_Open, Total_Due
FROM ({{credit_report}})
