-- First and last level and distinct levels per UTC day.
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS block_date, MIN(level) AS start_level,
       MAX(level) AS end_level, COUNT(DISTINCT level) AS block_count
FROM blocks
GROUP BY 1
