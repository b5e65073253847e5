-- Through the latest block day: highest level plus one against the number of block rows.
WITH t AS (
    SELECT MAX(level) AS tip, COUNT(*) AS n FROM blocks
    WHERE CAST(timezone('UTC', timestamp) AS DATE) <= (SELECT MAX(CAST(timezone('UTC', timestamp) AS DATE)) FROM blocks)
)
SELECT 'blocks_count' AS "check", tip + 1 AS expected, n AS actual, COALESCE(tip + 1 = n, false) AS passed FROM t
