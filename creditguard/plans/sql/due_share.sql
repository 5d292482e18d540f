-- Due share per debtor, rounded on the exact binary value.
SELECT KdNr AS customer_id, Due_In_Percent_Of_Total FROM ({{credit_report}})
