-- Frozen funds lost and earned by each accusation of double baking or endorsing.
WITH b AS (SELECT DISTINCT ON (level) level, operations FROM raw_backlog),
g AS (SELECT level, gi, operations[gi + 1] AS grp FROM b, unnest(range(len(operations))) t(gi)),
o AS (SELECT level, gi, oi, grp[oi + 1].contents AS contents FROM g, unnest(range(len(grp))) t(oi)),
c AS (SELECT level, gi, oi, ci, contents[ci + 1] AS c FROM o, unnest(range(len(contents))) t(ci)),
u AS (SELECT level, gi, oi, ci, c.kind AS evidence_kind, c.payload AS payload, unnest(c.metadata_updates) AS u FROM c
      WHERE c.kind IN ('double_baking_evidence', 'double_endorsement_evidence', 'double_preendorsement_evidence'))
SELECT level, gi AS operation_group_index, oi AS operation_index, ci AS content_index, u.delegate AS delegate,
       evidence_kind, TRY_CAST(payload ->> '$.denounced_1_level' AS BIGINT) AS denounced_level,
       CAST(COALESCE(-SUM(u.change) FILTER (u.change < 0), 0) AS BIGINT) AS lost,
       CAST(COALESCE(SUM(u.change) FILTER (u.change > 0), 0) AS BIGINT) AS earned
FROM u
WHERE u.kind = 'freezer'
GROUP BY ALL
