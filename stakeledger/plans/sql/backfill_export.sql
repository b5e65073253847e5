-- Export of every raw day: rows per table and day (0 for kinds without rows) and each day's level range.
WITH b AS (
    SELECT DISTINCT ON (level) level, CAST(timezone('UTC', timestamp) AS DATE) AS d, balance_updates, operations
    FROM raw_blocks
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
    SELECT unnest(['blocks', 'balance_updates', 'activate_account_operations', 'ballot_operations',
                   'delegation_operations', 'endorsement_operations', 'origination_operations',
                   'proposals_operations', 'reveal_operations', 'transaction_operations']) AS table_name
),
span AS (SELECT d, MIN(level) AS lo, MAX(level) AS hi FROM b GROUP BY d)
SELECT n.table_name, s.d AS block_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS row_count,
       s.lo AS start_level, s.hi AS end_level
FROM names n CROSS JOIN span s LEFT JOIN counts c ON c.table_name = n.table_name AND c.d = s.d
