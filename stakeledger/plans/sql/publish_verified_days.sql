-- Per UTC day: declared and found operations, and whether they agree.
WITH operations AS (
    SELECT timestamp FROM transaction_operations
    UNION ALL
    SELECT timestamp FROM endorsement_operations
    UNION ALL
    SELECT timestamp FROM delegation_operations
    UNION ALL
    SELECT timestamp FROM reveal_operations
    UNION ALL
    SELECT timestamp FROM origination_operations
    UNION ALL
    SELECT timestamp FROM ballot_operations
    UNION ALL
    SELECT timestamp FROM proposals_operations
    UNION ALL
    SELECT timestamp FROM activate_account_operations
),
declared AS (
    SELECT CAST(timestamp AS DATE) AS date, SUM(number_of_operations) AS declared FROM blocks GROUP BY 1
),
found AS (
    SELECT CAST(timestamp AS DATE) AS date, COUNT(*) AS found FROM operations GROUP BY 1
),
days AS (
    SELECT date FROM declared
    UNION
    SELECT date FROM found
    UNION
    SELECT CAST(timestamp AS DATE) FROM balance_updates
)
SELECT date, CAST(declared AS BIGINT) AS declared, COALESCE(found, 0) AS found, COALESCE(declared = COALESCE(found, 0), false) AS published
FROM days LEFT JOIN declared USING (date) LEFT JOIN found USING (date)
WHERE date IS NOT NULL
