-- Net change per address and UTC day with entries.
WITH ledger AS (
    SELECT timestamp, CASE WHEN kind = 'contract' THEN contract ELSE delegate END AS address, change AS value
    FROM balance_updates
    WHERE status IS NULL OR status = 'applied'
    UNION ALL
    SELECT timestamp, address, balance_change AS value
    FROM migrations
)
SELECT address, CAST(timezone('UTC', timestamp) AS DATE) AS date, CAST(SUM(value) AS BIGINT) AS balance_increment
FROM ledger
GROUP BY 1, 2
