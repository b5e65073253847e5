-- Per UTC day with blocks: blocks, bakers, declared operations, applied volume and all fees.
WITH b AS (
    SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, COUNT(*) AS blocks, COUNT(DISTINCT baker) AS bakers,
           CAST(SUM(number_of_operations) AS BIGINT) AS declared_operations
    FROM blocks GROUP BY 1
), t AS (
    SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date,
           SUM(CASE WHEN status = 'applied' THEN 1 ELSE 0 END) AS transfers,
           SUM(CASE WHEN status = 'applied' THEN amount ELSE 0 END) AS volume,
           SUM(COALESCE(fee, 0)) AS fees
    FROM transaction_operations GROUP BY 1
)
SELECT b.date, b.blocks, b.bakers, b.declared_operations,
       CAST(COALESCE(t.transfers, 0) AS BIGINT) AS transfers, CAST(COALESCE(t.volume, 0) AS BIGINT) AS volume,
       CAST(COALESCE(t.fees, 0) AS BIGINT) AS fees
FROM b LEFT JOIN t ON b.date = t.date
