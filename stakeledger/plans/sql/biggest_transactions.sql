-- The 1,000 largest applied transfers; ties broken by position key, NULL first.
SELECT *
FROM transaction_operations
WHERE status = 'applied'
ORDER BY amount DESC NULLS LAST, level ASC NULLS FIRST, operation_group_index ASC NULLS FIRST,
         operation_index ASC NULLS FIRST, content_index ASC NULLS FIRST, internal_operation_index ASC NULLS FIRST
LIMIT 1000
