-- Each source's delegate after its latest applied delegation (internal after top-level).
SELECT source, delegate, level AS since_level
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY source
        ORDER BY level DESC, operation_group_index DESC, operation_index DESC, content_index DESC,
                 internal_operation_index DESC NULLS LAST) AS rn
    FROM delegation_operations WHERE status = 'applied'
) WHERE rn = 1
