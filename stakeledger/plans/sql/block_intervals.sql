-- Seconds since the parent level, for blocks whose parent level exists.
SELECT b.level, (epoch_us(b.timestamp) - epoch_us(p.timestamp)) / 1000000.0 AS seconds, b.baker
FROM blocks b JOIN blocks p ON p.level = b.level - 1
WHERE b.level > 0
