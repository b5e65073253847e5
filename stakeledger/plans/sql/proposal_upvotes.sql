-- Per period and proposal hash: distinct upvoting sources and the first level.
SELECT period, proposal, COUNT(DISTINCT source) AS upvoters, MIN(level) AS first_level
FROM (SELECT period, source, level, unnest(proposals) AS proposal FROM proposals_operations)
GROUP BY period, proposal
