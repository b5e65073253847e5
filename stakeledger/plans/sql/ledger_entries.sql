-- Every effective balance update and every migration as a signed entry.
WITH ledger AS (
    SELECT timestamp, CASE WHEN kind = 'contract' THEN contract ELSE delegate END AS address, change AS value
    FROM balance_updates
    WHERE status IS NULL OR status = 'applied'
    UNION ALL
    SELECT timestamp, address, balance_change AS value
    FROM migrations
)
SELECT timestamp, address, value FROM ledger
