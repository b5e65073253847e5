-- Per current delegate: own balance, balances of its delegators (not itself), delegators, total.
WITH ledger AS (
    SELECT timestamp, CASE WHEN kind = 'contract' THEN contract ELSE delegate END AS address, change AS value
    FROM balance_updates
    WHERE status IS NULL OR status = 'applied'
    UNION ALL
    SELECT timestamp, address, balance_change AS value
    FROM migrations
),
balances AS (SELECT address, SUM(value) AS balance FROM ledger GROUP BY address),
cur_deleg AS (
    SELECT source, delegate FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY source ORDER BY level DESC, operation_group_index DESC,
            operation_index DESC, content_index DESC, internal_operation_index DESC NULLS LAST) AS rn
        FROM delegation_operations WHERE status = 'applied'
    ) WHERE rn = 1 AND delegate IS NOT NULL
),
delegated AS (
    SELECT c.delegate, COALESCE(SUM(b.balance), 0) AS delegated_balance, COUNT(*) AS delegators
    FROM cur_deleg c LEFT JOIN balances b ON c.source IS NOT DISTINCT FROM b.address
    WHERE c.source IS DISTINCT FROM c.delegate
    GROUP BY c.delegate
)
SELECT d.delegate, CAST(COALESCE(b.balance, 0) AS BIGINT) AS own_balance,
       CAST(COALESCE(g.delegated_balance, 0) AS BIGINT) AS delegated_balance,
       CAST(COALESCE(g.delegators, 0) AS BIGINT) AS delegators,
       CAST(COALESCE(b.balance, 0) + COALESCE(g.delegated_balance, 0) AS BIGINT) AS staking_balance
FROM (SELECT DISTINCT delegate FROM cur_deleg) d
LEFT JOIN balances b ON d.delegate = b.address
LEFT JOIN delegated g ON d.delegate = g.delegate
