-- Per table: rows, distinct rows and exact repeats.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
SELECT 'blocks' AS table_name, (SELECT COUNT(*) FROM blocks) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM blocks)) AS distinct_rows
UNION ALL SELECT 'balance_updates', (SELECT COUNT(*) FROM balance_updates), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM balance_updates))
UNION ALL SELECT 'migrations', (SELECT COUNT(*) FROM migrations), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM migrations))
UNION ALL SELECT 'activate_account_operations', (SELECT COUNT(*) FROM activate_account_operations), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM activate_account_operations))
UNION ALL SELECT 'ballot_operations', (SELECT COUNT(*) FROM ballot_operations), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ballot_operations))
UNION ALL SELECT 'delegation_operations', (SELECT COUNT(*) FROM delegation_operations), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM delegation_operations))
UNION ALL SELECT 'endorsement_operations', (SELECT COUNT(*) FROM endorsement_operations), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM endorsement_operations))
UNION ALL SELECT 'origination_operations', (SELECT COUNT(*) FROM origination_operations), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM origination_operations))
UNION ALL SELECT 'proposals_operations', (SELECT COUNT(*) FROM proposals_operations), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM proposals_operations))
UNION ALL SELECT 'reveal_operations', (SELECT COUNT(*) FROM reveal_operations), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM reveal_operations))
UNION ALL SELECT 'transaction_operations', (SELECT COUNT(*) FROM transaction_operations), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM transaction_operations))
)
