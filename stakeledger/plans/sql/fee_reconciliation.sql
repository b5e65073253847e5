-- Top-level manager contents whose fee differs from the source's metadata fee debit.
WITH contents AS (
    SELECT DISTINCT * FROM (
        SELECT level, operation_group_index, operation_index, content_index, source, fee, 'delegation' AS operation_kind FROM delegation_operations WHERE internal_operation_index IS NULL
        UNION ALL SELECT level, operation_group_index, operation_index, content_index, source, fee, 'origination' FROM origination_operations WHERE internal_operation_index IS NULL
        UNION ALL SELECT level, operation_group_index, operation_index, content_index, source, fee, 'reveal' FROM reveal_operations WHERE internal_operation_index IS NULL
        UNION ALL SELECT level, operation_group_index, operation_index, content_index, source, fee, 'transaction' FROM transaction_operations WHERE internal_operation_index IS NULL
    )
), debits AS (
    SELECT level, operation_group_index, operation_index, content_index, contract AS source, -SUM(change) AS debit
    FROM (SELECT DISTINCT * FROM balance_updates WHERE type = 'operation_metadata' AND kind = 'contract')
    GROUP BY level, operation_group_index, operation_index, content_index, contract
)
SELECT c.level, c.operation_group_index, c.operation_index, c.content_index, c.operation_kind, c.fee,
       CAST(COALESCE(d.debit, 0) AS BIGINT) AS debit
FROM contents c LEFT JOIN debits d USING (level, operation_group_index, operation_index, content_index, source)
WHERE COALESCE(c.fee, 0) <> COALESCE(d.debit, 0)
