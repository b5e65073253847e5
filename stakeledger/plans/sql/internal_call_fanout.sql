-- Per top-level contract call: internal rows, their amount, and whether any failed.
WITH base AS (SELECT DISTINCT * FROM transaction_operations),
calls AS (
    SELECT DISTINCT level, operation_group_index, operation_index, content_index, destination
    FROM base WHERE internal_operation_index IS NULL AND starts_with(destination, 'KT1')
),
internal AS (
    SELECT level, operation_group_index, operation_index, content_index, COUNT(*) AS internal_ops,
           CAST(SUM(amount) AS BIGINT) AS internal_amount,
           BOOL_OR(status IS DISTINCT FROM 'applied') AS failed
    FROM base WHERE internal_operation_index IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT c.level, c.operation_group_index, c.operation_index, c.content_index, c.destination,
       i.internal_ops, i.internal_amount, i.failed
FROM calls c JOIN internal i USING (level, operation_group_index, operation_index, content_index)
