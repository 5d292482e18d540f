-- The reported limit of each invoiced debtor.
SELECT KdNr AS customer_id, Credit_Limit FROM ({{credit_report}})
