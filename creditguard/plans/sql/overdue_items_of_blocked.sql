-- Overdue real invoices of blocked debtors.
SELECT i.item_id, i.customer_id, i.ledger, i.due_date, i.amount,
       CAST(date_diff('day', i.due_date, DATE '2026-06-30') AS INTEGER) AS days_overdue
FROM open_items i
WHERE i.amount > 0 AND i.due_date <= DATE '2026-06-30'
  AND i.customer_id IN (SELECT KdNr FROM ({{credit_report}}) WHERE Blocked = 1)
