-- Every table on every day of the backlog: missing without blocks, empty without rows, otherwise loaded.
WITH b AS (
    SELECT DISTINCT ON (level) level, CAST(timezone('UTC', timestamp) AS DATE) AS d, balance_updates, operations
    FROM raw_backlog
),
g AS (SELECT b.d, gi, b.operations[gi + 1] AS grp FROM b, unnest(range(len(b.operations))) t(gi)),
o AS (SELECT g.d, g.grp[oi + 1] AS op FROM g, unnest(range(len(g.grp))) t(oi)),
c AS (SELECT o.d, o.op.contents[ci + 1] AS c FROM o, unnest(range(len(o.op.contents))) t(ci)),
ops AS (
    SELECT d, c.kind AS kind FROM c
    UNION ALL
    SELECT d, c.internal_results[ii + 1].kind FROM c, unnest(range(len(c.internal_results))) t(ii)
),
updates AS (
    SELECT d, SUM(len(balance_updates)) AS n FROM b GROUP BY d
    UNION ALL
    SELECT d, SUM(len(c.metadata_updates) + len(c.result_updates)
               + COALESCE(list_sum(list_transform(c.internal_results, lambda r: len(r.balance_updates))), 0))
    FROM c GROUP BY d
),
counts AS (
    SELECT 'blocks' AS table_name, d, COUNT(*) AS n FROM b GROUP BY d
    UNION ALL SELECT 'balance_updates', d, SUM(n) FROM updates GROUP BY d
    UNION ALL SELECT kind || '_operations', d, COUNT(*) FROM ops GROUP BY kind, d
),
names AS (
    SELECT unnest(['blocks', 'balance_updates']) AS table_name
    UNION ALL
    SELECT unnest(['activate_account', 'ballot', 'delegation', 'double_baking_evidence', 'double_endorsement_evidence',
                   'double_preendorsement_evidence', 'endorsement', 'endorsement_with_slot', 'increase_paid_storage',
                   'origination', 'preendorsement', 'proposals', 'register_global_constant', 'reveal',
                   'seed_nonce_revelation', 'set_deposits_limit', 'transaction', 'vdf_revelation']) || '_operations'
),
days AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d FROM b),
held AS (SELECT DISTINCT d FROM b)
SELECT n.table_name, s.d AS block_date,
       CASE WHEN h.d IS NULL THEN 'missing' WHEN COALESCE(c.n, 0) = 0 THEN 'empty' ELSE 'loaded' END AS state,
       CASE WHEN h.d IS NOT NULL THEN CAST(COALESCE(c.n, 0) AS BIGINT) END AS row_count
FROM names n CROSS JOIN days s LEFT JOIN held h ON h.d = s.d
LEFT JOIN counts c ON c.table_name = n.table_name AND c.d = s.d
