-- One header row per distinct raw level with its operation-group and operation counts.
SELECT DISTINCT ON (level) level, proto, predecessor, timestamp, validation_pass, operations_hash, fitness, context,
       protocol, chain_id, block_hash, nonce_hash, consumed_gas, baker, voting_period_kind, cycle, cycle_position,
       voting_period, voting_period_position, expected_commitment,
       CAST(len(operations) AS BIGINT) AS number_of_operation_groups,
       CAST(COALESCE(list_sum(list_transform(operations, lambda g: COALESCE(list_sum(list_transform(g,
            lambda op: COALESCE(list_sum(list_transform(op.contents, lambda c: 1 + COALESCE(len(c.internal_results), 0))), 0))), 0))), 0) AS BIGINT)
         AS number_of_operations
FROM raw_blocks
