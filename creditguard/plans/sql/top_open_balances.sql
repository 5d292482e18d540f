-- The hundred largest open balances.
SELECT CAST(row_number() OVER (ORDER BY Total_Open DESC, KdNr) AS INTEGER) AS rank,
       KdNr, Total_Open, Credit_Limit, Blocked
FROM ({{credit_report}})
ORDER BY Total_Open DESC, KdNr LIMIT 100
