-- One row per position key whose copies are all identical; conflicting keys are left out.
WITH per_key AS (
    SELECT level, operation_group_index, operation_index, content_index, internal_operation_index, COUNT(DISTINCT t) AS variants
    FROM (SELECT *, struct_pack(*COLUMNS(*)) AS t FROM transaction_operations)
    GROUP BY ALL
)
SELECT DISTINCT t.level, t.operation_group_index, t.operation_index, t.content_index, t.internal_operation_index,
       t.operation_hash, t.source, t.amount, t.status
FROM transaction_operations t JOIN per_key k
  ON t.level IS NOT DISTINCT FROM k.level AND t.operation_group_index IS NOT DISTINCT FROM k.operation_group_index
 AND t.operation_index IS NOT DISTINCT FROM k.operation_index AND t.content_index IS NOT DISTINCT FROM k.content_index
 AND t.internal_operation_index IS NOT DISTINCT FROM k.internal_operation_index
WHERE k.variants = 1
