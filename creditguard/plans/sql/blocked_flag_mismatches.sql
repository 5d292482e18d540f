-- Stored rows whose Blocked flag disagrees with the rule.
SELECT DISTINCT KdNr, Import_Date, Blocked AS stored_blocked,
       CAST(CASE WHEN Credit_Limit_Exhaustion > 1.2
                  OR (Oldest_Invoice > 30 AND coalesce(Due_In_Percent_Of_Total > 0.3, false))
            THEN 1 ELSE 0 END AS INTEGER) AS rule_blocked
FROM report_log
WHERE Blocked <> CAST(CASE WHEN Credit_Limit_Exhaustion > 1.2
                            OR (Oldest_Invoice > 30 AND coalesce(Due_In_Percent_Of_Total > 0.3, false))
                      THEN 1 ELSE 0 END AS INTEGER)
