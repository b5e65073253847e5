"""Flatten the node's nested blocks into the flat day tables.

A raw block carries its header, its block-level balance updates and
``operations``: a list (validation passes) of lists (operations) of
operations, each with ``contents``, each content with its own updates and
``internal_results``.  The positions in these lists are the envelope indexes
of the flat tables, all zero-based.

Flattening uses ``posexplode`` generators and higher-order array functions:
no shuffle, no Python.
Repeated raw rows of one level are identical copies; :func:`distinct_blocks`
keeps one per level.  Columns of the raw block named in ``keep`` are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeledger import schemas
from stakeledger.functions.columns import length_or_zero, record_to_json, utc_date
from stakeledger.sources.strict import one_object


def distinct_blocks(raw: DataFrame) -> DataFrame:
    """One raw row per level (repeats of a level are identical copies).

    Only the repeated levels are de-duplicated.  The levels that occur more
    than once are found from the level column alone (a shuffle of one long
    per row); rows of all other levels pass through an anti-join against
    that small set without moving their nested payload, and only the rows of
    repeated levels are shuffled to keep one copy each.
    """
    repeated = (
        raw.groupBy("level").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1).select("level")
    )
    once = raw.join(repeated, "level", "left_anti")
    again = raw.join(repeated, "level", "left_semi").dropDuplicates(["level"])
    return once.unionByName(again)


def block_range_scan(raw: DataFrame, start: int, end: int) -> DataFrame:
    """Raw blocks with ``start <= level <= end`` (both ends included), one per level."""
    rows = raw.where(F.col("level").between(start, end))
    return distinct_blocks(rows.select("level", "block_hash", "timestamp", "baker"))


def flatten_blocks(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One header row per block with its operation-group and operation counts.

    ``number_of_operations`` counts every content and every internal result,
    computed with nested ``aggregate`` higher-order functions over the arrays.
    """
    per_content = "(acc, c) -> acc + 1 + coalesce(size(c.internal_results), 0)"
    per_op = f"(acc, op) -> acc + aggregate(coalesce(op.contents, array()), 0L, {per_content})"
    per_group = f"(acc, g) -> acc + aggregate(coalesce(g, array()), 0L, {per_op})"
    ops_count = F.expr(f"aggregate(coalesce(operations, array()), 0L, {per_group})")
    return raw.select(
        *[F.col(c) for c in schemas.HEADER_COLUMNS],
        length_or_zero(F.col("operations")).cast("bigint").alias("number_of_operation_groups"),
        ops_count.cast("bigint").alias("number_of_operations"),
        *keep,
    )


def contents(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per content with block identity, operation fields and three positions."""
    groups = raw.select(
        "level", "timestamp", "block_hash", *keep, F.posexplode("operations").alias("operation_group_index", "g")
    )
    ops = groups.select(
        "level", "timestamp", "block_hash", *keep, "operation_group_index",
        F.posexplode("g").alias("operation_index", "op"),
    )
    return ops.select(
        "level",
        "timestamp",
        "block_hash",
        *keep,
        F.col("op.branch").alias("branch"),
        F.col("op.signature").alias("signature"),
        F.col("op.hash").alias("operation_hash"),
        "operation_group_index",
        "operation_index",
        F.posexplode("op.contents").alias("content_index", "c"),
    )


_IDENTITY = [
    "level",
    "timestamp",
    "block_hash",
    "branch",
    "signature",
    "operation_hash",
    "operation_group_index",
    "operation_index",
    "content_index",
]


def flatten_operations(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per content and one per internal result, with zero-based positions.

    A content and its internal results are gathered into one array and exploded
    together, so each block is read once.
    """
    fields = "'kind', {0}.kind, 'status', {0}.status, 'payload', {0}.payload"
    own = f"array(named_struct('place', cast(null as int), {fields.format('c')}))"
    internal = (
        "transform(coalesce(c.internal_results, array()), "
        f"(r, i) -> named_struct('place', i, {fields.format('r')}))"
    )
    rows = contents(raw, keep).select(*_IDENTITY, *keep, F.explode(F.expr(f"concat({own}, {internal})")).alias("x"))
    out = rows.select(
        *_IDENTITY,
        F.col("x.place").alias("internal_operation_index"),
        F.col("x.kind").alias("operation_kind"),
        F.col("x.status").alias("status"),
        F.col("x.payload").alias("payload"),
        *keep,
    )
    return out.select(
        *[F.col(c).cast("bigint").alias(c) if c.endswith("_index") else F.col(c) for c in out.columns]
    )


def table_lines(rows: DataFrame, table: str) -> DataFrame:
    """The rows of a flat table as JSON lines ``value`` with their ``table_name`` and ``block_date``."""
    return rows.select(
        record_to_json(schemas.names_of(table)).alias("value"),
        F.lit(table).alias("table_name"),
        utc_date("timestamp").alias("block_date"),
    )


def operation_lines(ops: DataFrame, kinds: list[str]) -> DataFrame:
    """Flattened operations of the given kinds as JSON lines ``value`` with their ``table_name`` and ``block_date``.

    A line has the envelope, the status if the kind declares one, and the payload's
    own fields as they stand, so that loading can still reject a badly typed one.
    A payload that is no JSON object adds no fields.
    """
    with_status = [kind for kind in kinds if "status" in [name for name, _, _ in schemas.KIND_COLUMNS[kind]]]
    # Line breaks between the fields are legal JSON, but would end the line.
    payload = F.translate(F.trim("payload"), "\n\r", "  ")
    has_fields = one_object(F.col("payload")).isNotNull() & ~F.col("payload").rlike(r"^\s*\{\s*\}\s*$")
    parts = ops.where(F.col("operation_kind").isin(kinds)).select(
        "operation_kind",
        "timestamp",
        record_to_json(schemas.ENVELOPE_COLUMNS).alias("envelope"),
        F.when(F.col("operation_kind").isin(with_status), record_to_json(["status"])).alias("outcome"),
        F.when(has_fields, payload).alias("own"),
    )
    fields = [F.expr(f"substring({part}, 2, length({part}) - 2)") for part in ("envelope", "outcome", "own")]
    return parts.select(
        F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}")).alias("value"),
        F.concat("operation_kind", F.lit("_operations")).alias("table_name"),
        utc_date("timestamp").alias("block_date"),
    )


def _tagged(arr: str, type_name: str, hash_: str, g: str, o: str, c: str, i: str, status: str) -> str:
    """SQL for an array's updates as tagged structs, with each update's own list position."""
    return (
        f"transform(coalesce({arr}, array()), (u, k) -> named_struct("
        f"'type', '{type_name}', 'operation_hash', {hash_}, "
        f"'operation_group_index', {g}, 'operation_index', {o}, 'content_index', {c}, "
        f"'internal_operation_index', {i}, 'balance_update_index', cast(k as bigint), "
        f"'status', {status}, 'u', u))"
    )


_NULL_LONG = "cast(null as bigint)"
_NULL_STR = "cast(null as string)"


def _all_updates_sql() -> str:
    """One array per block holding every update of the block, tagged with its place."""
    block = _tagged("balance_updates", "block", _NULL_STR, _NULL_LONG, _NULL_LONG, _NULL_LONG, _NULL_LONG, _NULL_STR)
    gi, oi, ci, ii = "cast(gi as bigint)", "cast(oi as bigint)", "cast(ci as bigint)", "cast(ii as bigint)"
    metadata = _tagged("c.metadata_updates", "operation_metadata", "op.hash", gi, oi, ci, _NULL_LONG, _NULL_STR)
    result = _tagged("c.result_updates", "operation_result", "op.hash", gi, oi, ci, _NULL_LONG, "c.status")
    internal = _tagged("r.balance_updates", "internal_operation_result", "op.hash", gi, oi, ci, ii, "r.status")
    per_content = (
        f"concat({metadata}, {result}, "
        f"flatten(transform(coalesce(c.internal_results, array()), (r, ii) -> {internal})))"
    )
    per_op = f"flatten(transform(coalesce(op.contents, array()), (c, ci) -> {per_content}))"
    per_group = f"flatten(transform(coalesce(grp, array()), (op, oi) -> {per_op}))"
    ops = f"flatten(transform(coalesce(operations, array()), (grp, gi) -> {per_group}))"
    return f"concat({block}, {ops})"


def flatten_balance_updates(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Balance updates from their four nesting places, tagged with type, position and status.

    * block updates: type ``block``, no operation position, no status;
    * a content's ``metadata_updates``: ``operation_metadata``, no status;
    * a content's ``result_updates``: ``operation_result``, the content's status;
    * an internal result's updates: ``internal_operation_result``, its status.

    All four places are gathered into one array per block with nested
    ``transform`` functions and exploded once, so a block is read and
    exploded in a single pass.
    """
    rows = raw.select("level", "timestamp", "block_hash", *keep, F.explode(F.expr(_all_updates_sql())).alias("x"))
    return rows.select(
        "level",
        "timestamp",
        "block_hash",
        F.col("x.type").alias("type"),
        F.col("x.operation_hash").alias("operation_hash"),
        F.col("x.operation_group_index").alias("operation_group_index"),
        F.col("x.operation_index").alias("operation_index"),
        F.col("x.content_index").alias("content_index"),
        F.col("x.internal_operation_index").alias("internal_operation_index"),
        F.col("x.balance_update_index").alias("balance_update_index"),
        F.col("x.status").alias("status"),
        F.col("x.u.kind").alias("kind"),
        F.col("x.u.contract").alias("contract"),
        F.col("x.u.delegate").alias("delegate"),
        F.col("x.u.change").alias("change"),
        F.col("x.u.category").alias("category"),
        *keep,
    )


def split_by_operation_kind(ops: DataFrame, kinds: list[str]) -> dict[str, DataFrame]:
    """Route flattened operation rows into one typed frame per kind.

    The kind-specific columns come from the JSON ``payload`` parsed with the
    kind's declared schema (``from_json``, a JVM expression); ``status`` comes
    from the content itself.  Absent arrays become empty arrays.
    """
    out: dict[str, DataFrame] = {}
    for kind in kinds:
        cols = schemas.KIND_COLUMNS[kind]
        payload_cols = [c for c in cols if c[0] != "status"]
        ddl = schemas.ddl_of_columns(payload_cols) if payload_cols else "`_unused` string"
        rows = ops.where(F.col("operation_kind") == kind).withColumn(
            "_p", F.from_json(F.col("payload"), ddl)
        )
        select = [F.col(c) for c in schemas.ENVELOPE_COLUMNS]
        for name, typ, _ in cols:
            if name == "status":
                select.append(F.col("status"))
            elif typ.startswith("array<"):
                empty = F.array().cast(typ)
                select.append(F.coalesce(F.col(f"_p.`{name}`"), empty).alias(name))
            else:
                select.append(F.col(f"_p.`{name}`").alias(name))
        out[kind] = rows.select(*select)
    return out
