-- Per UTC day, top-level and internal apart: applied transfer counts, totals, maxima and senders.
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, internal_operation_index IS NOT NULL AS internal,
       COUNT(*) AS transfers, CAST(SUM(amount) AS BIGINT) AS volume, MAX(amount) AS max_amount,
       COUNT(DISTINCT source) AS senders
FROM transaction_operations WHERE status = 'applied'
GROUP BY 1, 2
