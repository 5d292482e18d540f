-- Invoices whose debtor's last report row before midnight of the invoice date says blocked.
WITH invoices AS (
  SELECT DISTINCT item_id, customer_id, invoice_date, amount FROM open_items
  WHERE amount > 0 AND invoice_date IS NOT NULL
), runs AS (SELECT DISTINCT KdNr, Import_Date, Blocked FROM report_log)
SELECT item_id, customer_id, invoice_date, amount, Import_Date
FROM invoices ASOF JOIN runs ON KdNr = customer_id AND CAST(invoice_date AS TIMESTAMP) >= Import_Date
WHERE Blocked = 1
