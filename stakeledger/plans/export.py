"""Export raw node blocks as day-partitioned JSON-line tables.

For each UTC day the export writes ``blocks``, ``balance_updates`` and one table per
operation kind, the day manifest ``start,end``, and a completion marker per table
(row count 0 for a table with no rows that day).  A rerun of a day replaces exactly
that day's files; other days are never touched.

Blocks are flattened once for all tables, and one write partitioned by table and day
delivers them.  Every table and day also gets a blank line, which readers skip: it
replaces what an earlier run left of a table that has no rows any more.  Markers count
the lines that really landed.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger import schemas
from stakeledger.functions.columns import utc_date
from stakeledger.operators import flatten as FL
from stakeledger.sources import landing, manifest, markers

log = logging.getLogger(__name__)


class EmptyDay(Exception):
    """Raised when a day to export has no blocks."""


def _day(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _ranges(raw_days: DataFrame) -> DataFrame:
    return raw_days.groupBy(utc_date("timestamp").alias("block_date")).agg(
        F.min("level").alias("start_level"), F.max("level").alias("end_level")
    )


def landing_lines(raw: DataFrame, kinds: list[str]) -> DataFrame:
    """The JSON lines of all tables that distinct raw blocks give, with their table and day."""
    blocks = FL.table_lines(FL.flatten_blocks(raw), "blocks")
    updates = FL.table_lines(FL.flatten_balance_updates(raw), "balance_updates")
    return blocks.unionByName(updates).unionByName(FL.operation_lines(FL.flatten_operations(raw), kinds))


def export_report(spark: SparkSession, root: str, days: list[dt.date]) -> DataFrame:
    marks = markers.read_markers(spark, root).where(F.col("block_date").isin([F.lit(d) for d in days]))
    ranges = manifest.read_manifest(spark, root).where(F.col("block_date").isin([F.lit(d) for d in days]))
    return marks.join(ranges, "block_date", "left").select(
        "table_name", "block_date", "row_count", "start_level", "end_level"
    )


def export_day(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    day: str | dt.date,
    kinds: list[str] | None = None,
) -> DataFrame:
    """Export one UTC day; returns one row per table with its count and the day's level range.

    Raises :class:`EmptyDay` when the day has no blocks.
    """
    day = _day(day)
    if not export_days(spark, raw, root, day, day, kinds):
        raise EmptyDay(f"no blocks on {day.isoformat()}")
    return export_report(spark, root, [day])


def backfill_export(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    start: str | dt.date,
    end: str | dt.date,
    kinds: list[str] | None = None,
) -> DataFrame:
    """Export every day of ``[start, end]`` that has blocks, each day independently.

    Days without blocks are absent from the result and named in a warning.
    """
    start, end = _day(start), _day(end)
    days = export_days(spark, raw, root, start, end, kinds)
    missing = [d for d in (start + dt.timedelta(days=i) for i in range((end - start).days + 1)) if d not in days]
    if missing:
        log.warning("no blocks on %s", ", ".join(d.isoformat() for d in missing))
    return export_report(spark, root, days)


def export_days(
    spark: SparkSession, raw: DataFrame, root: str, start: dt.date, end: dt.date, kinds: list[str] | None = None
) -> list[dt.date]:
    """Write the landing files, manifests and markers of a range of days; returns those that have blocks."""
    kinds = list(kinds or schemas.DEFAULT_KINDS)
    lo = F.lit(dt.datetime.combine(start, dt.time()))
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))
    in_range = raw.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    ranges = _ranges(in_range)
    days = sorted(r["block_date"] for r in ranges.select("block_date").collect())
    if not days:
        return days
    names = schemas.DAY_TABLES + [schemas.kind_table(kind) for kind in kinds]
    blank = ranges.select(F.lit("").alias("value"), F.explode(F.array(*map(F.lit, names))).alias("table_name"), "block_date")
    landing.write_lines(landing_lines(FL.distinct_blocks(in_range), kinds).unionByName(blank), root)
    manifest.write_manifest(ranges, root)
    landed = landing.landed_rows(spark, root, start, end).where(F.col("table_name").isin(names))
    markers.write_markers(landed.where(F.col("block_date").isin([F.lit(d) for d in days])), root)
    return days
