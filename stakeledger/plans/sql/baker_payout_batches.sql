-- Operations whose top-level transfers number five or more and share one baker as source.
WITH top AS (SELECT DISTINCT * FROM transaction_operations WHERE internal_operation_index IS NULL),
per_op AS (
    SELECT operation_hash, MIN(source) AS source, MIN(level) AS level, COUNT(*) AS transfers,
           COUNT(DISTINCT source) AS sources, COUNT(source) AS with_source,
           CAST(COALESCE(SUM(CASE WHEN status = 'applied' THEN amount END), 0) AS BIGINT) AS paid,
           COUNT(DISTINCT destination) AS recipients
    FROM top GROUP BY operation_hash
)
SELECT operation_hash, source, level, transfers, paid, recipients
FROM per_op
WHERE transfers >= 5 AND sources = 1 AND with_source = transfers
  AND source IN (SELECT baker FROM blocks WHERE baker IS NOT NULL)
