-- Raw blocks from the lowest raw level to the middle of the raw level range, one per level.
WITH r AS (SELECT MIN(level) AS lo, MAX(level) AS hi FROM raw_blocks)
SELECT DISTINCT level, block_hash, timestamp, baker
FROM raw_blocks, r
WHERE level BETWEEN r.lo AND (r.lo + r.hi) // 2
