-- Per UTC day: applied transfers of at least 1,000,000,000 micro-units, identical repeats once.
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, COUNT(*) AS transfers,
       CAST(SUM(amount) AS BIGINT) AS volume, COUNT(DISTINCT source) AS senders, MAX(amount) AS largest
FROM (SELECT DISTINCT * FROM transaction_operations WHERE status = 'applied' AND amount >= 1000000000)
GROUP BY 1
