-- Operations per UTC day and kind, top-level and internal apart.
WITH ops AS (
    SELECT timestamp, internal_operation_index, 'activate_account' AS operation_kind FROM activate_account_operations
    UNION ALL SELECT timestamp, internal_operation_index, 'ballot' FROM ballot_operations
    UNION ALL SELECT timestamp, internal_operation_index, 'delegation' FROM delegation_operations
    UNION ALL SELECT timestamp, internal_operation_index, 'endorsement' FROM endorsement_operations
    UNION ALL SELECT timestamp, internal_operation_index, 'origination' FROM origination_operations
    UNION ALL SELECT timestamp, internal_operation_index, 'proposals' FROM proposals_operations
    UNION ALL SELECT timestamp, internal_operation_index, 'reveal' FROM reveal_operations
    UNION ALL SELECT timestamp, internal_operation_index, 'transaction' FROM transaction_operations
)
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, operation_kind,
       CAST(SUM(CASE WHEN internal_operation_index IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS top_level,
       CAST(SUM(CASE WHEN internal_operation_index IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS internal
FROM ops GROUP BY 1, 2
