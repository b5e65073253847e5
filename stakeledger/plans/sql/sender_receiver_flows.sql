-- Applied value flow per (source, destination) pair.
SELECT source, destination, COUNT(*) AS transfers, CAST(SUM(amount) AS BIGINT) AS amount,
       MIN(level) AS first_level, MAX(level) AS last_level
FROM transaction_operations WHERE status = 'applied'
GROUP BY source, destination
