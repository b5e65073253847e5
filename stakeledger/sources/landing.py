"""JSON-line landing files, one folder per table and UTC day.

Layout: ``{root}/table_name=T/block_date=YYYY-MM-DD/part-*``, so one write can
feed all tables.  Files keep explicit nulls and microsecond timestamps, so a
written table reads back exactly.  Day folders are replaced with dynamic
partition overwrite, so writing some days never touches the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.functions.columns import utc_date

# Timestamp text in landing files: ISO-8601 with microseconds and a zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def table_dir(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/table_name={table}"


def day_dir(root: str, table: str, day: str | dt.date) -> str:
    return f"{table_dir(root, table)}/block_date={_iso(day)}"


def _iso(day: str | dt.date) -> str:
    return day.isoformat() if isinstance(day, dt.date) else str(day)


def json_writer(df: DataFrame, compression: str | None = None):
    writer = (
        df.write.option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )
    if compression:
        writer = writer.option("compression", compression)
    return writer


def write_days(df: DataFrame, root: str, table: str, day_col: str | None = None) -> None:
    """Write ``df`` as JSON lines into the day folder of each row's UTC date.

    Only the days present in ``df`` are replaced.  ``day_col`` names an
    existing date column to partition on; by default it is the UTC date of
    ``timestamp``.
    """
    if day_col is None:
        df = df.withColumn("block_date", utc_date("timestamp"))
    elif day_col != "block_date":
        df = df.withColumnRenamed(day_col, "block_date")
    (
        json_writer(day_clustered(df))
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("block_date")
        .json(table_dir(root, table))
    )


def write_lines(lines: DataFrame, root: str) -> None:
    """Write finished JSON lines ``value`` into the folders of their ``table_name`` and ``block_date`` in one job.

    Only folders that get a line, be it a blank one, are replaced.
    """
    (
        lines.hint("rebalance", "table_name", "block_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table_name", "block_date")
        .text(root)
    )


def landed_rows(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """``table_name``, ``block_date`` and ``row_count`` of every landed table and day of a range; blank lines count 0."""
    files = spark.read.schema("value string, table_name string, block_date date").option("basePath", root)
    lines = files.text(f"{root.rstrip('/')}/table_name=*").where(F.col("block_date").between(F.lit(start), F.lit(end)))
    return lines.groupBy("table_name", "block_date").agg(F.count_if(F.trim("value") != "").alias("row_count"))


def day_clustered(df: DataFrame) -> DataFrame:
    """Cluster rows by ``block_date`` before a day-partitioned write.

    The ``rebalance`` hint lets adaptive execution size the write tasks:
    rows of one day go to the same tasks, small days are merged and a large
    day is split into tasks of the advisory partition size, so every day
    folder gets a few files of reasonable size instead of one file per task
    and day.
    """
    return df.hint("rebalance", "block_date")


def write_day(df: DataFrame, root: str, table: str, day: str | dt.date) -> None:
    """Replace one day folder with the rows of ``df`` (no partition column).

    The folder is overwritten even when ``df`` is empty, so a day that lost
    its rows ends up with no rows rather than its old files.
    """
    json_writer(df.drop("block_date")).mode("overwrite").json(day_dir(root, table, day))


def read_lines(
    spark: SparkSession, root: str, table: str, days: list | None = None, glob: str | None = None
) -> DataFrame:
    """Raw text lines of a table's landing files, with the day folder they came from.

    Every visible file of the table's day folders is a landing file (Spark
    skips names starting with ``_`` or ``.``); ``glob`` narrows that to file
    names matching a pattern.  ``days`` limits the read to those day folders
    (partition pruning on the folder names).  Blank lines are dropped.
    """
    reader = spark.read.option("pathGlobFilter", glob) if glob else spark.read
    lines = reader.text(table_dir(root, table))
    if "block_date" not in lines.columns:
        lines = lines.withColumn("block_date", F.lit(None).cast("date"))
    lines = lines.select("value", F.col("block_date").cast("date").alias("block_date"))
    if days is not None:
        lines = lines.where(F.col("block_date").isin([F.to_date(F.lit(_iso(d))) for d in days]))
    return lines.where(F.trim(F.col("value")) != "")
