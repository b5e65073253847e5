-- A lossless round trip returns the transaction rows unchanged.
SELECT level, timestamp, operation_hash, content_index, internal_operation_index, amount, status, parameters
FROM transaction_operations
