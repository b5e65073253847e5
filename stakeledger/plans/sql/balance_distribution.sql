-- Address groups per order of magnitude of balance; zero and negative balances apart.
WITH ledger AS (
    SELECT CASE WHEN kind = 'contract' THEN contract ELSE delegate END AS address, change AS value
    FROM balance_updates WHERE status IS NULL OR status = 'applied'
    UNION ALL SELECT address, balance_change FROM migrations
), b AS (SELECT address, SUM(value) AS balance FROM ledger GROUP BY address)
SELECT CASE WHEN balance < 0 THEN 'negative' WHEN balance = 0 THEN 'zero'
            ELSE '1e' || CAST(CAST(floor(log10(CAST(balance AS DOUBLE))) AS BIGINT) AS VARCHAR) END AS bucket,
       COUNT(*) AS addresses, CAST(SUM(balance) AS BIGINT) AS total_balance,
       CAST(MIN(balance) AS BIGINT) AS min_balance, CAST(MAX(balance) AS BIGINT) AS max_balance
FROM b GROUP BY 1
