-- Tokens moved to each recipient by applied calls of a contract's entry point "transfer".
WITH calls AS (
    SELECT DISTINCT * FROM transaction_operations
    WHERE status = 'applied' AND destination LIKE 'KT1%' AND json_valid(parameters)
),
moves AS (
    SELECT destination, level, unnest(json_extract(parameters, '$.value[*]')) AS move
    FROM calls
    WHERE json_extract_string(parameters, '$.entrypoint') = 'transfer'
)
SELECT destination AS contract, move ->> '$.args[0].string' AS recipient, COUNT(*) AS movements,
       CAST(SUM(CAST(move ->> '$.args[1].int' AS HUGEINT)) AS DECIMAL(38, 0)) AS quantity, MAX(level) AS last_level
FROM moves
WHERE move ->> '$.prim' = 'Pair' AND json_array_length(move, '$.args') = 2
  AND json_type(move, '$.args[0].string') = 'VARCHAR' AND json_type(move, '$.args[1].int') = 'VARCHAR'
  AND regexp_full_match(move ->> '$.args[1].int', '-?[0-9]+')
GROUP BY ALL
