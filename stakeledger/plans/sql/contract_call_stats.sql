-- Per contract and entry point: calls, applied calls, applied amount, distinct callers.
WITH calls AS (SELECT DISTINCT * FROM transaction_operations WHERE starts_with(destination, 'KT1'))
SELECT destination, json_extract_string(parameters, '$.entrypoint') AS entrypoint,
       COUNT(*) AS calls,
       CAST(SUM(CASE WHEN status = 'applied' THEN 1 ELSE 0 END) AS BIGINT) AS applied,
       CAST(COALESCE(SUM(CASE WHEN status = 'applied' THEN amount END), 0) AS BIGINT) AS amount,
       COUNT(DISTINCT source) AS callers
FROM calls GROUP BY 1, 2
