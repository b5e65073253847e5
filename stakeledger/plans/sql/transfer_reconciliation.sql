-- Applied transfers between different accounts whose result updates do not sum to the amount.
WITH changes AS (
    SELECT level, operation_group_index, operation_index, content_index,
           COALESCE(internal_operation_index, -1) AS internal_index, contract, SUM(change) AS change
    FROM (SELECT DISTINCT * FROM balance_updates WHERE type IN ('operation_result', 'internal_operation_result'))
    GROUP BY ALL
), moved AS (
    SELECT DISTINCT level, operation_group_index, operation_index, content_index, internal_operation_index,
           source, destination, amount, COALESCE(internal_operation_index, -1) AS internal_index
    FROM transaction_operations
    WHERE status = 'applied' AND amount > 0 AND source IS DISTINCT FROM destination
)
SELECT m.level, m.operation_group_index, m.operation_index, m.content_index, m.internal_operation_index, m.amount,
       CAST(COALESCE(s.change, 0) AS BIGINT) AS source_change, CAST(COALESCE(d.change, 0) AS BIGINT) AS destination_change
FROM moved m
LEFT JOIN changes s ON (s.level, s.operation_group_index, s.operation_index, s.content_index, s.internal_index, s.contract)
    = (m.level, m.operation_group_index, m.operation_index, m.content_index, m.internal_index, m.source) AND m.source IS NOT NULL
LEFT JOIN changes d ON (d.level, d.operation_group_index, d.operation_index, d.content_index, d.internal_index, d.contract)
    = (m.level, m.operation_group_index, m.operation_index, m.content_index, m.internal_index, m.destination) AND m.destination IS NOT NULL
WHERE COALESCE(s.change, 0) <> -m.amount OR COALESCE(d.change, 0) <> m.amount
