-- Per UTC day: first and last block level.
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS block_date, MIN(level) AS start_level, MAX(level) AS end_level
FROM blocks GROUP BY 1
