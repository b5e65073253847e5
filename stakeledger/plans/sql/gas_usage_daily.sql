-- Per UTC day and status: top-level transaction contents, gas asked and used, storage and fees.
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, status, COUNT(*) AS contents,
       CAST(COALESCE(SUM(gas_limit), 0) AS BIGINT) AS gas_limit,
       CAST(COALESCE(SUM(consumed_gas), 0) AS BIGINT) AS consumed_gas,
       CAST(COALESCE(SUM(storage_size), 0) AS BIGINT) AS storage_size,
       CAST(COALESCE(SUM(fee), 0) AS BIGINT) AS fees
FROM (SELECT DISTINCT * FROM transaction_operations WHERE internal_operation_index IS NULL)
GROUP BY 1, 2
