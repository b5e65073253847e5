"""Catch up after an outage: export, load and report a whole backlog of raw blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger import schemas
from stakeledger.plans.export import export_days
from stakeledger.plans.load import load_versions, operations_view_sql
from stakeledger.sources import landing, manifest
from stakeledger.sources.markers import expected_grid


def catch_up(
    spark: SparkSession,
    raw: DataFrame,
    landing_root: str,
    warehouse: str,
    start: dt.date,
    end: dt.date,
    database: str = "backlog",
    kinds: list[str] | None = None,
) -> DataFrame:
    """Export the days of a range, load all tables and say how each table stands on each day.

    All operation kinds are covered unless ``kinds`` names some.  Returns ``table_name``,
    ``block_date``, ``state`` and ``row_count``: ``missing`` if the node has no block of
    that day (count NULL), ``empty`` if it has blocks but the table no row, otherwise
    ``loaded``.  Missing days don't fail the job.  A line that breaks its declared schema
    does, before any table is replaced.  Running it again gives the same tables.
    """
    kinds = list(kinds or schemas.ALL_KINDS)
    tables = schemas.DAY_TABLES + [schemas.kind_table(kind) for kind in kinds]
    db_path = f"{warehouse.rstrip('/')}/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{db_path}'")
    days = export_days(spark, raw, landing_root, start, end, kinds)
    grid = expected_grid(spark, tables, start, end)
    if not days:
        return grid.select("*", F.lit("missing").alias("state"), F.lit(None).cast("bigint").alias("row_count"))
    load_versions(spark, {t: landing.read_lines(spark, landing_root, t) for t in tables}, db_path, database)
    spark.sql(operations_view_sql(database, kinds))
    envelopes = spark.table(f"`{database}`.`operations`").select(
        F.concat("operation_kind", F.lit("_operations")).alias("table_name"), "block_date"
    )
    for table in schemas.DAY_TABLES:
        envelopes = envelopes.unionByName(spark.table(f"`{database}`.`{table}`").select(F.lit(table).alias("table_name"), "block_date"))
    counts = envelopes.groupBy("table_name", "block_date").agg(F.count(F.lit(1)).alias("rows"))
    present = manifest.read_manifest(spark, landing_root).select("block_date", F.lit(True).alias("present"))
    found = F.col("present").isNotNull()
    return grid.join(present, "block_date", "left").join(counts, ["table_name", "block_date"], "left").select(
        "table_name",
        "block_date",
        F.when(~found, "missing").when(F.col("rows").isNull(), "empty").otherwise("loaded").alias("state"),
        F.when(found, F.coalesce("rows", F.lit(0))).alias("row_count"),
    )
