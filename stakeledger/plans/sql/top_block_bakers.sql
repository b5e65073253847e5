-- The 1,000 bakers with the most blocks; ties by baker, NULL first.
SELECT baker, COUNT(*) AS block_count
FROM blocks
GROUP BY baker
ORDER BY block_count DESC, baker ASC NULLS FIRST
LIMIT 1000
