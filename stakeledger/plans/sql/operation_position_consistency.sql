-- Operations whose rows carry several hashes, or whose content or internal positions have gaps.
WITH base AS (
    SELECT DISTINCT * FROM (
        SELECT level, operation_group_index, operation_index, content_index, internal_operation_index, operation_hash FROM activate_account_operations
        UNION ALL SELECT level, operation_group_index, operation_index, content_index, internal_operation_index, operation_hash FROM ballot_operations
        UNION ALL SELECT level, operation_group_index, operation_index, content_index, internal_operation_index, operation_hash FROM delegation_operations
        UNION ALL SELECT level, operation_group_index, operation_index, content_index, internal_operation_index, operation_hash FROM endorsement_operations
        UNION ALL SELECT level, operation_group_index, operation_index, content_index, internal_operation_index, operation_hash FROM origination_operations
        UNION ALL SELECT level, operation_group_index, operation_index, content_index, internal_operation_index, operation_hash FROM proposals_operations
        UNION ALL SELECT level, operation_group_index, operation_index, content_index, internal_operation_index, operation_hash FROM reveal_operations
        UNION ALL SELECT level, operation_group_index, operation_index, content_index, internal_operation_index, operation_hash FROM transaction_operations
    )
), ops AS (
    SELECT level, operation_group_index, operation_index, COUNT(DISTINCT operation_hash) AS hashes,
           COUNT(DISTINCT content_index) AS n, MIN(content_index) AS lo, MAX(content_index) AS hi
    FROM base GROUP BY 1, 2, 3
), internal AS (
    SELECT level, operation_group_index, operation_index, content_index,
           COUNT(DISTINCT internal_operation_index) AS n, MIN(internal_operation_index) AS lo, MAX(internal_operation_index) AS hi
    FROM base WHERE internal_operation_index IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT level, operation_group_index, operation_index, 'hash_conflict' AS problem FROM ops WHERE hashes > 1
UNION ALL
SELECT level, operation_group_index, operation_index, 'content_gap' FROM ops WHERE lo <> 0 OR hi <> n - 1
UNION ALL
SELECT DISTINCT level, operation_group_index, operation_index, 'internal_gap' FROM internal WHERE lo <> 0 OR hi <> n - 1
