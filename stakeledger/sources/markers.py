"""Completion markers and partition readiness.

A marker records that a table's export for a day finished, with its row
count; a day with no rows of a table still gets a marker with count 0, so
"empty" and "not landed yet" stay distinguishable.  Markers are a small
Parquet table partitioned by day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.functions.columns import utc_date

MARKER_TABLE = "_markers"


def _date(d):
    return F.to_date(F.lit(d.isoformat() if isinstance(d, dt.date) else d))


def expected_grid(spark: SparkSession, tables: list[str], start, end) -> DataFrame:
    """Every ``(table_name, block_date)`` of a table list and an inclusive date range.

    Built with two ``explode`` generators over a one-row frame, so the grid
    is produced in place rather than by joining two relations.
    """
    days = F.sequence(_date(start), _date(end))
    return (
        spark.range(1)
        .select(F.explode(F.when(_date(start) <= _date(end), days).otherwise(F.array().cast("array<date>"))).alias("block_date"))
        .select(F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"), "block_date")
    )


def row_counts_by_day(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, block_date, row_count)`` of each table's rows per UTC day."""
    parts = [
        df.groupBy(utc_date("timestamp").alias("block_date")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "block_date", "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def completion_markers(tables: dict[str, DataFrame], days: DataFrame) -> DataFrame:
    """One marker per table and day of ``days``: rows of that table dated that day, 0 if none."""
    names = list(tables)
    grid = days.select("block_date").distinct().select(
        F.explode(F.array(*[F.lit(t) for t in names])).alias("table_name"), "block_date"
    )
    counts = row_counts_by_day(tables)
    return grid.join(counts, ["table_name", "block_date"], "left").select(
        "table_name", "block_date", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )


def write_markers(markers: DataFrame, root: str) -> None:
    """Store markers, replacing only the days present in ``markers``.

    Markers are a few rows per day (one per table), so one task writes them.
    """
    (
        markers.repartition(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("block_date")
        .parquet(f"{root.rstrip('/')}/{MARKER_TABLE}")
    )


def read_markers(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{MARKER_TABLE}"
    return spark.read.schema("table_name string, row_count bigint, block_date date").parquet(path)


def partition_readiness(markers: DataFrame, spark: SparkSession, tables: list[str], start, end) -> DataFrame:
    """Expected ``(table_name, block_date)`` pairs of the range that have no marker yet.

    A marker with ``row_count`` 0 counts as landed.
    """
    grid = expected_grid(spark, tables, start, end)
    landed = markers.select("table_name", "block_date")
    return grid.join(landed, ["table_name", "block_date"], "left_anti")
