-- Invoiced debtors without a usable limit.
SELECT r.KdNr, l.customer_id IS NOT NULL AS zero_limit, r.Total_Open, r.Total_Due, r.Oldest_Invoice, r.Blocked
FROM ({{credit_report}}) r
LEFT JOIN (SELECT DISTINCT customer_id FROM credit_limits) l ON l.customer_id = r.KdNr
WHERE r.Credit_Limit = -10
