-- Balance and entry count of every address group, NULL included.
WITH ledger AS (
    SELECT timestamp, CASE WHEN kind = 'contract' THEN contract ELSE delegate END AS address, change AS value
    FROM balance_updates
    WHERE status IS NULL OR status = 'applied'
    UNION ALL
    SELECT timestamp, address, balance_change AS value
    FROM migrations
)
SELECT address, CAST(SUM(value) AS BIGINT) AS balance, COUNT(*) AS entries
FROM ledger
GROUP BY address
