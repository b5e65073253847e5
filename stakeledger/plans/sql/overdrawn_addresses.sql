-- Addresses whose balance falls below zero after a block, with and without repeated updates.
WITH moved AS (
    SELECT * FROM balance_updates WHERE status IS NULL OR status = 'applied'
),
entries AS (
    SELECT CASE WHEN kind = 'contract' THEN contract ELSE delegate END AS address, level, change AS value, 0 AS once
    FROM moved
    UNION ALL
    SELECT CASE WHEN kind = 'contract' THEN contract ELSE delegate END, level, 0, change
    FROM (SELECT DISTINCT * FROM moved)
    UNION ALL
    SELECT address, level, balance_change, balance_change FROM migrations
),
balances AS (
    SELECT address, level,
           SUM(SUM(COALESCE(value, 0))) OVER w AS balance,
           SUM(SUM(COALESCE(once, 0))) OVER w AS once
    FROM entries
    WHERE address IS NOT NULL AND level IS NOT NULL
    GROUP BY address, level
    WINDOW w AS (PARTITION BY address ORDER BY level)
)
SELECT address, MIN(level) FILTER (WHERE balance < 0) AS first_level, CAST(MIN(balance) AS BIGINT) AS lowest_balance,
       MIN(once) >= 0 AS caused_by_repeats
FROM balances
GROUP BY address
HAVING MIN(balance) < 0
