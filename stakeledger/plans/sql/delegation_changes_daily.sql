-- Per UTC day and delegate: sources that moved to it and sources that moved away.
WITH d AS (SELECT DISTINCT * FROM delegation_operations WHERE status = 'applied'),
moves AS (
    SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, source, delegate AS new_delegate,
           LAG(delegate) OVER (PARTITION BY source ORDER BY level, operation_group_index, operation_index,
                                content_index, internal_operation_index NULLS FIRST) AS old_delegate
    FROM d
),
changes AS (
    SELECT date, new_delegate AS delegate, source AS g, NULL AS l FROM moves
    WHERE new_delegate IS DISTINCT FROM old_delegate AND new_delegate IS NOT NULL
    UNION ALL
    SELECT date, old_delegate, NULL, source FROM moves
    WHERE new_delegate IS DISTINCT FROM old_delegate AND old_delegate IS NOT NULL
)
SELECT date, delegate, COUNT(DISTINCT g) AS gained, COUNT(DISTINCT l) AS lost
FROM changes GROUP BY date, delegate
