-- Stored report rows with Blocked recomputed from their own measures.
SELECT KdNr, Due_In_Percent_Of_Total, Oldest_Invoice, Credit_Limit_Exhaustion, Credit_Limit, Total_Open, Total_Due,
       Import_Date,
       CAST(CASE WHEN Credit_Limit_Exhaustion > 1.2
                  OR (Oldest_Invoice > 30 AND coalesce(Due_In_Percent_Of_Total > 0.3, false))
            THEN 1 ELSE 0 END AS INTEGER) AS Blocked
FROM report_log
