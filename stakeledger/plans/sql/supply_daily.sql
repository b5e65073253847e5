-- Coins in existence at the end of every UTC day from the first to the last ledger entry.
WITH moved AS (
    SELECT timestamp, kind, change AS value
    FROM (SELECT DISTINCT * FROM balance_updates)
    WHERE status IS NULL OR status = 'applied'
    UNION ALL
    SELECT timestamp, 'contract', balance_change FROM migrations
),
dated AS (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, kind, value FROM moved WHERE timestamp IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date FROM dated),
totals AS (
    SELECT days.date,
           CAST(COALESCE(SUM(value) FILTER (kind = 'contract'), 0) AS BIGINT) AS liquid,
           CAST(COALESCE(SUM(value) FILTER (kind IS DISTINCT FROM 'contract'), 0) AS BIGINT) AS frozen
    FROM days JOIN dated ON dated.date <= days.date
    GROUP BY days.date
)
SELECT date, liquid, frozen, liquid + frozen AS supply,
       liquid + frozen - COALESCE(LAG(liquid + frozen) OVER (ORDER BY date), 0) AS issued
FROM totals
