-- Balance updates of every distinct raw level from block, metadata, result and internal-result lists.
WITH b AS (SELECT DISTINCT ON (level) level, timestamp, block_hash, balance_updates, operations FROM raw_blocks),
g AS (SELECT b.level, b.timestamp, b.block_hash, gi, b.operations[gi + 1] AS grp
      FROM b, unnest(range(len(b.operations))) t(gi)),
o AS (SELECT g.level, g.timestamp, g.block_hash, g.gi, oi, g.grp[oi + 1] AS op
      FROM g, unnest(range(len(g.grp))) t(oi)),
c AS (SELECT o.level, o.timestamp, o.block_hash, o.gi, o.oi, o.op.hash AS h, ci, o.op.contents[ci + 1] AS c
      FROM o, unnest(range(len(o.op.contents))) t(ci)),
i AS (SELECT c.level, c.timestamp, c.block_hash, c.gi, c.oi, c.h, c.ci, ii, c.c.internal_results[ii + 1] AS r
      FROM c, unnest(range(len(c.c.internal_results))) t(ii))
SELECT level, timestamp, block_hash, 'block' AS type, CAST(NULL AS VARCHAR) AS operation_hash,
       CAST(NULL AS BIGINT) AS operation_group_index, CAST(NULL AS BIGINT) AS operation_index,
       CAST(NULL AS BIGINT) AS content_index, CAST(NULL AS BIGINT) AS internal_operation_index,
       ui AS balance_update_index, CAST(NULL AS VARCHAR) AS status, balance_updates[ui + 1].kind AS kind,
       balance_updates[ui + 1].contract AS contract, balance_updates[ui + 1].delegate AS delegate,
       balance_updates[ui + 1].change AS change, balance_updates[ui + 1].category AS category
FROM b, unnest(range(len(b.balance_updates))) t(ui)
UNION ALL
SELECT level, timestamp, block_hash, 'operation_metadata', h, gi, oi, ci, NULL, ui, NULL,
       c.metadata_updates[ui + 1].kind, c.metadata_updates[ui + 1].contract, c.metadata_updates[ui + 1].delegate,
       c.metadata_updates[ui + 1].change, c.metadata_updates[ui + 1].category
FROM c, unnest(range(len(c.metadata_updates))) t(ui)
UNION ALL
SELECT level, timestamp, block_hash, 'operation_result', h, gi, oi, ci, NULL, ui, c.status,
       c.result_updates[ui + 1].kind, c.result_updates[ui + 1].contract, c.result_updates[ui + 1].delegate,
       c.result_updates[ui + 1].change, c.result_updates[ui + 1].category
FROM c, unnest(range(len(c.result_updates))) t(ui)
UNION ALL
SELECT level, timestamp, block_hash, 'internal_operation_result', h, gi, oi, ci, ii, ui, r.status,
       r.balance_updates[ui + 1].kind, r.balance_updates[ui + 1].contract, r.balance_updates[ui + 1].delegate,
       r.balance_updates[ui + 1].change, r.balance_updates[ui + 1].category
FROM i, unnest(range(len(r.balance_updates))) t(ui)
