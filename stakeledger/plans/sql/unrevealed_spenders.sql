-- tz accounts whose first applied top-level manager operation precedes their first applied reveal.
WITH spends AS (
    SELECT source, level, operation_group_index AS g, operation_index AS o, content_index AS c, 'transaction' AS kind
    FROM transaction_operations WHERE status = 'applied' AND internal_operation_index IS NULL AND starts_with(source, 'tz')
    UNION ALL
    SELECT source, level, operation_group_index, operation_index, content_index, 'delegation'
    FROM delegation_operations WHERE status = 'applied' AND internal_operation_index IS NULL AND starts_with(source, 'tz')
    UNION ALL
    SELECT source, level, operation_group_index, operation_index, content_index, 'origination'
    FROM origination_operations WHERE status = 'applied' AND internal_operation_index IS NULL AND starts_with(source, 'tz')
), first_spend AS (
    SELECT source, arg_min(struct_pack(level := level, g := g, o := o, c := c, kind := kind),
                           struct_pack(level := level, g := g, o := o, c := c, kind := kind)) AS s
    FROM spends GROUP BY source
), first_reveal AS (
    SELECT source, MIN(struct_pack(level := level, g := operation_group_index, o := operation_index, c := content_index)) AS r
    FROM reveal_operations WHERE status = 'applied' AND internal_operation_index IS NULL AND starts_with(source, 'tz')
    GROUP BY source
)
SELECT f.source, f.s.level AS first_use_level, r.r.level AS reveal_level
FROM first_spend f LEFT JOIN first_reveal r USING (source)
WHERE r.r IS NULL
   OR struct_pack(level := f.s.level, g := f.s.g, o := f.s.o, c := f.s.c) < r.r
