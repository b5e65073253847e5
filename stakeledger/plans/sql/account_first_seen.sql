-- First level at which an operation names each address, and that level's timestamp.
WITH mentions AS (
    SELECT public_key_hash AS address, level, timestamp FROM activate_account_operations
    UNION ALL SELECT source, level, timestamp FROM reveal_operations
    UNION ALL SELECT source, level, timestamp FROM delegation_operations
    UNION ALL SELECT source, level, timestamp FROM origination_operations
    UNION ALL SELECT source, level, timestamp FROM transaction_operations
    UNION ALL SELECT destination, level, timestamp FROM transaction_operations
    UNION ALL SELECT delegate, level, timestamp FROM delegation_operations
    UNION ALL SELECT unnest(originated_contracts), level, timestamp FROM origination_operations
),
lowest AS (
    SELECT address, MIN(level) AS first_level FROM mentions WHERE address IS NOT NULL GROUP BY address
),
firsts AS (
    SELECT l.address, l.first_level, MIN(m.timestamp) AS first_timestamp
    FROM lowest l JOIN mentions m ON m.address = l.address AND m.level = l.first_level
    GROUP BY l.address, l.first_level
)
SELECT address, first_level, first_timestamp FROM firsts
