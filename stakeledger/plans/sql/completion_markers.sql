-- Rows per table and UTC day, for every day with blocks and each of the ten tables (0 when none).
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', timestamp) AS DATE) AS block_date FROM blocks),
names AS (SELECT unnest(['blocks', 'balance_updates', 'activate_account_operations', 'ballot_operations',
                         'delegation_operations', 'endorsement_operations', 'origination_operations',
                         'proposals_operations', 'reveal_operations', 'transaction_operations']) AS table_name),
counts AS (
    SELECT 'blocks' AS table_name, CAST(timezone('UTC', timestamp) AS DATE) AS block_date, COUNT(*) AS n FROM blocks GROUP BY 2
    UNION ALL SELECT 'balance_updates', CAST(timezone('UTC', timestamp) AS DATE), COUNT(*) FROM balance_updates GROUP BY 2
    UNION ALL SELECT 'activate_account_operations', CAST(timezone('UTC', timestamp) AS DATE), COUNT(*) FROM activate_account_operations GROUP BY 2
    UNION ALL SELECT 'ballot_operations', CAST(timezone('UTC', timestamp) AS DATE), COUNT(*) FROM ballot_operations GROUP BY 2
    UNION ALL SELECT 'delegation_operations', CAST(timezone('UTC', timestamp) AS DATE), COUNT(*) FROM delegation_operations GROUP BY 2
    UNION ALL SELECT 'endorsement_operations', CAST(timezone('UTC', timestamp) AS DATE), COUNT(*) FROM endorsement_operations GROUP BY 2
    UNION ALL SELECT 'origination_operations', CAST(timezone('UTC', timestamp) AS DATE), COUNT(*) FROM origination_operations GROUP BY 2
    UNION ALL SELECT 'proposals_operations', CAST(timezone('UTC', timestamp) AS DATE), COUNT(*) FROM proposals_operations GROUP BY 2
    UNION ALL SELECT 'reveal_operations', CAST(timezone('UTC', timestamp) AS DATE), COUNT(*) FROM reveal_operations GROUP BY 2
    UNION ALL SELECT 'transaction_operations', CAST(timezone('UTC', timestamp) AS DATE), COUNT(*) FROM transaction_operations GROUP BY 2
)
SELECT n.table_name, d.block_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS row_count
FROM names n CROSS JOIN days d LEFT JOIN counts c ON c.table_name = n.table_name AND c.block_date = d.block_date
