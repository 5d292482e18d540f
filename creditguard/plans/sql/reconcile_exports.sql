-- Balances per ledger and debtor that differ between the export files and the open items.
WITH exported AS (
  SELECT f.ledger, c.customer_id, sum(c.amount) AS balance
  FROM ({{clean_invoices}}) c LEFT JOIN export_files f USING (export_id) GROUP BY ALL
), loaded AS (SELECT ledger, customer_id, sum(amount) AS balance FROM open_items GROUP BY ALL)
SELECT CASE WHEN e.customer_id IS NULL THEN l.ledger ELSE e.ledger END AS ledger,
       coalesce(e.customer_id, l.customer_id) AS customer_id,
       CAST(coalesce(e.balance, 0) AS DECIMAL(28,2)) AS exported_balance,
       CAST(coalesce(l.balance, 0) AS DECIMAL(28,2)) AS loaded_balance
FROM exported e FULL JOIN loaded l ON e.customer_id = l.customer_id AND e.ledger IS NOT DISTINCT FROM l.ledger
WHERE coalesce(e.balance, 0) <> coalesce(l.balance, 0)
