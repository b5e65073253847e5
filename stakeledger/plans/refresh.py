"""Keep a loaded table in line with its landing files as they arrive or change.

Both ways to find out what is new reload whole landing folders:

* :func:`ingest_landing` reads the landing files as a stream, so its checkpoint knows
  which files it has seen;
* :func:`late_day_refresh` compares listings, so it also notices files that vanished.

Rows normally lie in the folder of their own UTC date, but a folder may also hold rows
of other days.  Which days each folder feeds is kept beside the progress, so a reload
rewrites the days that a folder feeds now or fed before, together with what other
folders hold of them, and no others.  Days are replaced as a whole, so repeating a
reload after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.plans.load import remove_own_dir, stage_table
from stakeledger.session import shared_root
from stakeledger.sources import landing
from stakeledger.sources.state import latest_state, store_state
from stakeledger.sources.strict import SchemaViolation, parse_lines, typed_rows, violation_counts
from stakeledger.streaming.jobs import run_available

_LISTING_DDL = "path string, length bigint, modificationTime timestamp, folder date"
_FED_DDL = "folder date, block_date date"


def list_landing(spark: SparkSession, landing_root: str, table: str) -> DataFrame:
    """``path``, ``length``, ``modificationTime`` and day ``folder`` of every landing file of a table."""
    files = spark.read.format("binaryFile").load(landing.table_dir(landing_root, table))
    return files.select("path", "length", "modificationTime", F.col("block_date").cast("date").alias("folder"))


def changed_folders(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Day folders whose file set differs between two listings."""
    cur = current.alias("c")
    prev = previous.alias("p")
    joined = cur.join(prev, F.col("c.path") == F.col("p.path"), "full_outer")
    differs = (
        F.col("c.path").isNull()
        | F.col("p.path").isNull()
        | (F.col("c.length") != F.col("p.length"))
        | (F.col("c.modificationTime") != F.col("p.modificationTime"))
    )
    return joined.where(differs).select(F.coalesce("c.folder", "p.folder").alias("folder")).distinct()


def ingest_landing(spark: SparkSession, landing_root: str, table: str, table_path: str, checkpoint: str) -> DataFrame:
    """Bring newly landed day files into the table, from where the last run with ``checkpoint`` stopped.

    Files are read as a stream of lines; each batch reloads the folders it has files
    of.  A line that breaks the schema fails the run before anything is replaced; the
    next run tries the same files again.
    """
    files = spark.readStream.schema("value string, block_date date").text(landing.table_dir(landing_root, table))

    def replace_days(batch: DataFrame, _: int) -> None:
        folders = [r["block_date"] for r in batch.select("block_date").distinct().collect()]
        if folders:
            reload_folders(spark, landing_root, table, table_path, f"{checkpoint.rstrip('/')}/fed", folders)

    run_available(files.writeStream.foreachBatch(replace_days), f"{checkpoint.rstrip('/')}/stream")
    return spark.read.parquet(table_path)


def late_day_refresh(
    spark: SparkSession, landing_root: str, table: str, table_path: str, state_path: str
) -> DataFrame:
    """Bring ``table_path`` back in line with the landing files; returns the refreshed table.

    The first run (no listing yet) loads every folder.  File contents are read only
    where the listing changed.
    """
    shared_root(spark)
    current = list_landing(spark, landing_root, table).checkpoint()
    listings = f"{state_path.rstrip('/')}/files"
    run, previous = latest_state(spark, listings, _LISTING_DDL)
    changed = current.select("folder").distinct() if previous is None else changed_folders(current, previous)
    folders = [r["folder"] for r in changed.collect()]
    if folders:
        reload_folders(spark, landing_root, table, table_path, f"{state_path.rstrip('/')}/fed", folders)
        store_state(current, listings, run + 1)
    return spark.read.parquet(table_path)


def reload_folders(
    spark: SparkSession, landing_root: str, table: str, table_path: str, state_path: str, folders: list[dt.date]
) -> None:
    """Replace every day that the given landing folders feed or fed, after checking their lines."""
    run, stored = latest_state(spark, state_path, _FED_DDL)
    fed = {tuple(r) for r in stored.collect()} if stored is not None else set()
    lines = landing.read_lines(spark, landing_root, table, folders).withColumnRenamed("block_date", "folder")
    work = f"{table_path.rstrip('/')}_staging-{uuid.uuid4().hex[:8]}"
    staged = stage_table(spark, lines, table, work, keep=["folder"])
    try:
        violations = [r.asDict() for r in violation_counts(staged, table).collect()]
        if violations:
            raise SchemaViolation(violations)
        feeds = {tuple(r) for r in staged.select("folder", "block_date").distinct().collect()}
        days = {day for _, day in feeds} | {day for folder, day in fed if folder in folders}
        kept = {(folder, day) for folder, day in fed if folder not in folders}
        rows = typed_rows(staged, table)
        others = sorted({folder for folder, day in kept if day in days})
        if others:
            beside = typed_rows(parse_lines(landing.read_lines(spark, landing_root, table, others), table), table)
            rows = rows.unionByName(beside.where(F.col("block_date").isin([F.lit(day) for day in days])))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("block_date")
            .parquet(table_path)
        )
        for day in days - {day for _, day in feeds | kept}:
            rows.drop("block_date").limit(0).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/block_date={day.isoformat()}")
        store_state(spark.createDataFrame(sorted(feeds | kept), _FED_DDL), state_path, run + 1)
    finally:
        remove_own_dir(spark, work)
