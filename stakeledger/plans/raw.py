"""Jobs over the node's raw blocks and the landing-file layer.

``export_day``, ``backfill_export``, ``completion_markers``,
``block_range_manifest``, ``ndjson_round_trip`` and ``split_by_operation_kind``
write files; they write into a fresh folder below the cluster's shared
checkpoint folder and return what they wrote, read back from the files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger import schemas
from stakeledger.functions.columns import utc_date
from stakeledger.operators import chain as CH
from stakeledger.operators import flatten as FL
from stakeledger.operators import rewards as RW
from stakeledger.plans import export as EX
from stakeledger.plans.backlog import catch_up
from stakeledger.plans.load import load_operation_kinds
from stakeledger.session import fresh_dir, prepare
from stakeledger.sources import landing, manifest, markers
from stakeledger.sources.strict import parse_lines, typed_rows
from stakeledger.sources.tables import read_table, stack_kinds

# Tables the completion markers cover.
MARKED_TABLES = schemas.DAY_TABLES + [schemas.kind_table(k) for k in schemas.DEFAULT_KINDS]


def _raw(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "raw_blocks")


def raw_day_span(raw: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last UTC day of the raw archive (one aggregate row)."""
    r = raw.agg(F.min(utc_date("timestamp")).alias("lo"), F.max(utc_date("timestamp")).alias("hi")).first()
    return r["lo"], r["hi"]


def flatten_blocks(spark: SparkSession, root: str) -> DataFrame:
    """One header row per distinct raw block with its operation counts."""
    return FL.flatten_blocks(FL.distinct_blocks(_raw(spark, root)))


def flatten_operations(spark: SparkSession, root: str) -> DataFrame:
    """One row per content and internal result of every distinct raw block."""
    return FL.flatten_operations(FL.distinct_blocks(_raw(spark, root)))


def flatten_balance_updates(spark: SparkSession, root: str) -> DataFrame:
    """Balance updates of every distinct raw block from their four nesting places."""
    return FL.flatten_balance_updates(FL.distinct_blocks(_raw(spark, root)))


def split_by_operation_kind(spark: SparkSession, root: str) -> DataFrame:
    """Route raw operations into one typed table per kind; returns the transaction table.

    Every kind's table is written, also the empty ones.
    """
    ops = FL.flatten_operations(FL.distinct_blocks(_raw(spark, root)))
    out = fresh_dir(spark, "split")
    ops.write.partitionBy("operation_kind").parquet(f"{out}/operations")  # flattened once for all kinds
    stored = spark.read.schema(ops.schema).parquet(f"{out}/operations")
    for kind, df in FL.split_by_operation_kind(stored, schemas.DEFAULT_KINDS).items():
        df.write.mode("overwrite").parquet(f"{out}/{schemas.kind_table(kind)}")
    tx = spark.read.parquet(f"{out}/transaction_operations")
    return tx.select(*schemas.POSITION_KEY, "source", "destination", "fee", "amount", "status", "parameters")


def load_rare_operation_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Load the operation kinds a daily export leaves out from the node's backlog; returns all of them stacked."""
    backlog = FL.distinct_blocks(read_table(prepare(spark), root, "raw_backlog"))
    kinds = [k for k in schemas.ALL_KINDS if k not in schemas.DEFAULT_KINDS]
    out = fresh_dir(spark, "rare-kinds")
    loaded = load_operation_kinds(spark, FL.flatten_operations(backlog), kinds, f"{out}/landing", f"{out}/tables")
    names = dict.fromkeys(c for k in kinds for c in schemas.names_of(schemas.kind_table(k)))
    return stack_kinds(loaded, [*names, "block_date"])


def backlog_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Export and load every day of the node's backlog for all operation kinds; returns the state of each table and day."""
    backlog = read_table(prepare(spark), root, "raw_backlog")
    out = fresh_dir(spark, "backlog")
    return catch_up(spark, backlog, f"{out}/landing", f"{out}/warehouse", *raw_day_span(backlog))


def denunciation_penalties(spark: SparkSession, root: str) -> DataFrame:
    """Frozen funds that delegates lost or earned by each accusation in the node's backlog."""
    return RW.denunciation_penalties(FL.distinct_blocks(read_table(prepare(spark), root, "raw_backlog")))


def block_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw blocks from the lowest raw level to the middle of the raw level range."""
    raw = _raw(spark, root)
    r = raw.agg(F.min("level").alias("lo"), F.max("level").alias("hi")).first()
    if r["lo"] is None:
        return FL.block_range_scan(raw, 0, -1)
    return FL.block_range_scan(raw, r["lo"], (r["lo"] + r["hi"]) // 2)


def export_day(spark: SparkSession, root: str) -> DataFrame:
    """Export the first raw day as landing files, manifest and markers."""
    raw = _raw(spark, root)
    day, _ = raw_day_span(raw)
    return EX.export_day(spark, raw, fresh_dir(spark, "export"), day)


def backfill_export(spark: SparkSession, root: str) -> DataFrame:
    """Export every raw day, each independently, then rerun the first day alone."""
    raw = _raw(spark, root)
    lo, hi = raw_day_span(raw)
    out = fresh_dir(spark, "backfill")
    EX.backfill_export(spark, raw, out, lo, hi + dt.timedelta(days=1))
    EX.export_day(spark, raw, out, lo)
    return EX.export_report(spark, out, [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)])


def completion_markers(spark: SparkSession, root: str) -> DataFrame:
    """Markers for the ten tables over every day of the loaded history, stored as a marker table."""
    prepare(spark)
    tables = {t: read_table(spark, root, t) for t in MARKED_TABLES}
    days = tables["blocks"].select(utc_date("timestamp").alias("block_date")).distinct()
    out = fresh_dir(spark, "markers")
    markers.write_markers(markers.completion_markers(tables, days), out)
    return markers.read_markers(spark, out).select("table_name", "block_date", "row_count")


def block_range_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Store the per-day block ranges as ``start,end`` manifests and read them back."""
    ranges = CH.block_range_for_date(read_table(prepare(spark), root, "blocks"))
    out = fresh_dir(spark, "manifest")
    manifest.write_manifest(ranges.select("block_date", "start_level", "end_level"), out)
    return manifest.read_manifest(spark, out)


def ndjson_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write transactions as JSON lines per UTC day and read them back with the declared schema."""
    tx = read_table(prepare(spark), root, "transaction_operations")
    out = fresh_dir(spark, "ndjson")
    landing.write_days(tx.select(*schemas.names_of("transaction_operations")), out, "transaction_operations")
    parsed = parse_lines(landing.read_lines(spark, out, "transaction_operations"), "transaction_operations")
    return typed_rows(parsed, "transaction_operations", with_day=False).select(
        "level", "timestamp", "operation_hash", "content_index", "internal_operation_index", "amount", "status",
        "parameters",
    )
