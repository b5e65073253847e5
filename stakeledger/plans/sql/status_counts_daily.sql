-- Top-level manager contents per UTC day, kind and status; identical repeats once.
WITH base AS (
    SELECT DISTINCT *, 'transaction' AS operation_kind FROM transaction_operations WHERE internal_operation_index IS NULL
), d AS (
    SELECT DISTINCT *, 'delegation' AS operation_kind FROM delegation_operations WHERE internal_operation_index IS NULL
), r AS (
    SELECT DISTINCT *, 'reveal' AS operation_kind FROM reveal_operations WHERE internal_operation_index IS NULL
), o AS (
    SELECT DISTINCT *, 'origination' AS operation_kind FROM origination_operations WHERE internal_operation_index IS NULL
), allrows AS (
    SELECT timestamp, operation_kind, status FROM base
    UNION ALL SELECT timestamp, operation_kind, status FROM d
    UNION ALL SELECT timestamp, operation_kind, status FROM r
    UNION ALL SELECT timestamp, operation_kind, status FROM o
)
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, operation_kind, status, COUNT(*) AS contents
FROM allrows GROUP BY 1, 2, 3
