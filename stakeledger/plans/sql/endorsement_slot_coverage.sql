-- Per block above genesis: distinct endorsers and endorsed slots; missed = 32 - endorsed.
WITH endorsers AS (
    SELECT level, COUNT(DISTINCT delegate) AS endorsers FROM endorsement_operations GROUP BY level
), slots AS (
    SELECT level, COUNT(DISTINCT slot) AS endorsed_slots
    FROM (SELECT level, unnest(slots) AS slot FROM endorsement_operations) GROUP BY level
)
SELECT b.level, COALESCE(e.endorsers, 0) AS endorsers, COALESCE(s.endorsed_slots, 0) AS endorsed_slots,
       32 - COALESCE(s.endorsed_slots, 0) AS missed_slots
FROM (SELECT DISTINCT level FROM blocks WHERE level > 0) b
LEFT JOIN endorsers e ON b.level = e.level LEFT JOIN slots s ON b.level = s.level
