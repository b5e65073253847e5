-- Each delegator's share of its baker's rewards, by the balances held when the cycle began.
WITH cycles AS (SELECT cycle, MIN(level) AS start FROM blocks WHERE cycle IS NOT NULL GROUP BY cycle),
moved AS (SELECT DISTINCT * FROM balance_updates WHERE status IS NULL OR status = 'applied'),
ledger AS (
    SELECT level, CASE WHEN kind = 'contract' THEN contract ELSE delegate END AS address, change AS value FROM moved
    UNION ALL
    SELECT level, address, balance_change FROM migrations
),
balances AS (SELECT cycle, address, SUM(value) AS balance FROM cycles JOIN ledger ON level < start GROUP BY ALL),
chosen AS (
    SELECT cycle, source, delegate FROM cycles JOIN delegation_operations ON level < start
    WHERE status = 'applied'
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY cycle, source
        ORDER BY level DESC, operation_group_index DESC, operation_index DESC, content_index DESC,
                 internal_operation_index DESC NULLS LAST) = 1
),
shares AS (
    SELECT cycle, delegate, source AS delegator, balance
    FROM chosen JOIN balances USING (cycle) WHERE address = source AND delegate <> source AND balance > 0
),
rewards AS (
    SELECT cycle, delegate, SUM(change) AS rewards
    FROM moved JOIN (SELECT DISTINCT level, cycle FROM blocks) USING (level)
    WHERE kind = 'freezer' AND category = 'rewards' GROUP BY ALL HAVING SUM(change) > 0
),
stakes AS (
    SELECT s.cycle, s.delegate, SUM(s.balance) + GREATEST(COALESCE(ANY_VALUE(b.balance), 0), 0) AS stake
    FROM shares s LEFT JOIN balances b ON b.cycle = s.cycle AND b.address = s.delegate GROUP BY ALL
)
SELECT cycle, delegate, delegator, CAST(balance AS BIGINT) AS balance, CAST(stake AS BIGINT) AS stake,
       CAST(rewards AS BIGINT) AS rewards, CAST(rewards * balance // stake AS BIGINT) AS reward
FROM shares JOIN rewards USING (cycle, delegate) JOIN stakes USING (cycle, delegate)
