-- Balances counting entries up to and including 2018-08-15 00:00:00 UTC.
WITH ledger AS (
    SELECT timestamp, CASE WHEN kind = 'contract' THEN contract ELSE delegate END AS address, change AS value
    FROM balance_updates
    WHERE status IS NULL OR status = 'applied'
    UNION ALL
    SELECT timestamp, address, balance_change AS value
    FROM migrations
)
SELECT address, CAST(SUM(value) AS BIGINT) AS balance
FROM ledger
WHERE timestamp <= TIMESTAMPTZ '2018-08-15 00:00:00+00'
GROUP BY address
