-- Export of the first raw day: rows per table (0 for kinds without rows) and the day's level range.
WITH day AS (SELECT MIN(CAST(timezone('UTC', timestamp) AS DATE)) AS d FROM raw_blocks),
b AS (
    SELECT DISTINCT ON (level) level, timestamp, balance_updates, operations FROM raw_blocks
    WHERE CAST(timezone('UTC', timestamp) AS DATE) = (SELECT d FROM day)
),
g AS (SELECT b.level, gi, b.operations[gi + 1] AS grp FROM b, unnest(range(len(b.operations))) t(gi)),
o AS (SELECT g.level, g.grp[oi + 1] AS op FROM g, unnest(range(len(g.grp))) t(oi)),
c AS (SELECT o.level, o.op.contents[ci + 1] AS c FROM o, unnest(range(len(o.op.contents))) t(ci)),
ops AS (
    SELECT c.kind AS kind FROM c
    UNION ALL
    SELECT c.internal_results[ii + 1].kind FROM c, unnest(range(len(c.internal_results))) t(ii)
),
updates AS (
    SELECT SUM(len(balance_updates)) AS n FROM b
    UNION ALL
    SELECT SUM(len(c.metadata_updates) + len(c.result_updates)
               + COALESCE(list_sum(list_transform(c.internal_results, lambda r: len(r.balance_updates))), 0)) FROM c
),
counts AS (
    SELECT 'blocks' AS table_name, COUNT(*) AS n FROM b
    UNION ALL SELECT 'balance_updates', SUM(n) FROM updates
    UNION ALL SELECT kind || '_operations', COUNT(*) FROM ops GROUP BY kind
),
names AS (
    SELECT unnest(['blocks', 'balance_updates', 'activate_account_operations', 'ballot_operations',
                   'delegation_operations', 'endorsement_operations', 'origination_operations',
                   'proposals_operations', 'reveal_operations', 'transaction_operations']) AS table_name
),
span AS (SELECT MIN(level) AS lo, MAX(level) AS hi FROM b)
SELECT n.table_name, (SELECT d FROM day) AS block_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS row_count,
       (SELECT lo FROM span) AS start_level, (SELECT hi FROM span) AS end_level
FROM names n LEFT JOIN counts c ON c.table_name = n.table_name
