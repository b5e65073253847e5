-- Coins spent per day by the day of their receipt: overlaps of numbered receipts and spends.
WITH ledger AS (
    SELECT timestamp, CASE WHEN kind = 'contract' THEN contract ELSE delegate END AS address, change AS value
    FROM (SELECT DISTINCT * FROM balance_updates)
    WHERE status IS NULL OR status = 'applied'
    UNION ALL
    SELECT timestamp, address, balance_change FROM migrations
),
net AS (
    SELECT address, timestamp, SUM(value) AS value
    FROM ledger
    WHERE address IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY address, timestamp
    HAVING SUM(value) <> 0
),
numbered AS (
    SELECT address, timestamp, value, SUM(ABS(value)) OVER (PARTITION BY address, value > 0 ORDER BY timestamp) AS upto
    FROM net
),
matched AS (
    SELECT s.address, s.timestamp AS spent, CAST(r.timestamp AS DATE) AS received_date,
           LEAST(s.upto, r.upto) - GREATEST(s.upto + s.value, r.upto - r.value) AS coins
    FROM numbered s
    JOIN numbered r ON r.address = s.address AND r.timestamp < s.timestamp
        AND r.upto > s.upto + s.value AND r.upto - r.value < s.upto
    WHERE s.value < 0 AND r.value > 0
),
parts AS (
    SELECT CAST(spent AS DATE) AS spent_date, received_date, coins FROM matched
    UNION ALL
    SELECT CAST(timestamp AS DATE), NULL, -value FROM net WHERE value < 0
    UNION ALL
    SELECT CAST(spent AS DATE), NULL, -coins FROM matched
)
SELECT spent_date, received_date, CAST(SUM(coins) AS BIGINT) AS amount
FROM parts
GROUP BY spent_date, received_date
HAVING SUM(coins) > 0
