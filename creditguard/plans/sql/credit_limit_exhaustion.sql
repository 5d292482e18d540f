-- Open balance over the latest limit.
SELECT KdNr AS customer_id, Credit_Limit_Exhaustion FROM ({{credit_report}})
