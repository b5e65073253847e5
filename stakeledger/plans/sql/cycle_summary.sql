-- Per cycle: level range, blocks, bakers, blocks without baker, fees credited to bakers.
WITH fees AS (
    SELECT c.cycle, SUM(u.change) AS fees
    FROM balance_updates u JOIN (SELECT DISTINCT level, cycle FROM blocks) c ON u.level = c.level
    WHERE u.kind = 'freezer' AND u.category = 'fees' AND (u.status IS NULL OR u.status = 'applied')
    GROUP BY c.cycle
)
SELECT b.cycle, MIN(level) AS first_level, MAX(level) AS last_level, COUNT(*) AS blocks,
       COUNT(DISTINCT baker) AS bakers, CAST(SUM(CASE WHEN baker IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_baker,
       CAST(COALESCE(ANY_VALUE(f.fees), 0) AS BIGINT) AS fees
FROM blocks b LEFT JOIN fees f ON b.cycle IS NOT DISTINCT FROM f.cycle
GROUP BY b.cycle
