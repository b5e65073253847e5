-- The envelope of every operation table, stacked with its kind; repeats kept.
SELECT level, timestamp, block_hash, branch, signature, operation_hash, operation_group_index, operation_index, content_index, internal_operation_index, 'activate_account' AS operation_kind FROM activate_account_operations
UNION ALL SELECT level, timestamp, block_hash, branch, signature, operation_hash, operation_group_index, operation_index, content_index, internal_operation_index, 'ballot' FROM ballot_operations
UNION ALL SELECT level, timestamp, block_hash, branch, signature, operation_hash, operation_group_index, operation_index, content_index, internal_operation_index, 'delegation' FROM delegation_operations
UNION ALL SELECT level, timestamp, block_hash, branch, signature, operation_hash, operation_group_index, operation_index, content_index, internal_operation_index, 'endorsement' FROM endorsement_operations
UNION ALL SELECT level, timestamp, block_hash, branch, signature, operation_hash, operation_group_index, operation_index, content_index, internal_operation_index, 'origination' FROM origination_operations
UNION ALL SELECT level, timestamp, block_hash, branch, signature, operation_hash, operation_group_index, operation_index, content_index, internal_operation_index, 'proposals' FROM proposals_operations
UNION ALL SELECT level, timestamp, block_hash, branch, signature, operation_hash, operation_group_index, operation_index, content_index, internal_operation_index, 'reveal' FROM reveal_operations
UNION ALL SELECT level, timestamp, block_hash, branch, signature, operation_hash, operation_group_index, operation_index, content_index, internal_operation_index, 'transaction' FROM transaction_operations
