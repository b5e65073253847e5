-- Per period and proposal: sources voting yay, nay and pass, each counted once by its first ballot.
WITH firsts AS (
    SELECT period, source, proposal, ballot FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY period, source
            ORDER BY level, operation_group_index, operation_index, content_index) AS rn
        FROM ballot_operations
    ) WHERE rn = 1
)
SELECT period, proposal,
       CAST(SUM(CASE WHEN ballot = 'yay' THEN 1 ELSE 0 END) AS BIGINT) AS yay,
       CAST(SUM(CASE WHEN ballot = 'nay' THEN 1 ELSE 0 END) AS BIGINT) AS nay,
       CAST(SUM(CASE WHEN ballot = 'pass' THEN 1 ELSE 0 END) AS BIGINT) AS pass,
       COUNT(*) AS voters
FROM firsts GROUP BY period, proposal
