-- Every contract created by an applied origination (identical repeats once).
SELECT unnest(originated_contracts) AS contract, level, timestamp, operation_hash, source, balance, delegate
FROM (SELECT DISTINCT * FROM origination_operations WHERE status = 'applied')
