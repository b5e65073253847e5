-- Per cycle and delegate: endorsements, slots held and the share of the cycle's slots.
WITH e AS (SELECT DISTINCT * FROM endorsement_operations),
per AS (
    SELECT c.cycle, e.delegate, COUNT(*) AS endorsements, CAST(SUM(COALESCE(len(e.slots), 0)) AS BIGINT) AS slots
    FROM e JOIN (SELECT DISTINCT level, cycle FROM blocks) c ON e.level = c.level
    GROUP BY c.cycle, e.delegate
)
SELECT cycle, delegate, endorsements, slots,
       CASE WHEN SUM(slots) OVER (PARTITION BY cycle) = 0 THEN NULL
            ELSE slots / SUM(slots) OVER (PARTITION BY cycle) END AS slot_share
FROM per
