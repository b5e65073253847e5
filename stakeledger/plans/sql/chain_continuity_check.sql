-- Levels above genesis whose parent is missing or whose predecessor hash differs.
SELECT b.level,
       MIN(CASE WHEN p.level IS NULL THEN 'missing_parent' ELSE 'hash_mismatch' END) AS problem
FROM blocks b LEFT JOIN blocks p ON p.level = b.level - 1
WHERE b.level > 0 AND (p.level IS NULL OR b.predecessor <> p.block_hash)
GROUP BY b.level
