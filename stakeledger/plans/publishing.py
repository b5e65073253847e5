"""Publish exported days once they are verified; hold back the others.

Rows are first stored in a version folder that no reader looks at.  A day becomes
readable, in all tables together, when the list of releases names its version.
Each run adds one file to that list, which appears whole or not at all, so a run
that breaks off leaves every published day as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.functions.columns import utc_date

RELEASE = "block_date date, declared bigint, found bigint, published boolean, content string, version string"


def day_states(tables: dict[str, DataFrame]) -> DataFrame:
    """Per UTC day with rows: declared and found operations, whether they agree, and a hash of all rows.

    ``tables`` holds ``blocks``, ``balance_updates`` and operation tables by name.
    """
    parts = []
    for name, df in tables.items():
        row_hash = F.xxhash64(F.lit(name), *df.columns).cast("decimal(20,0)")
        declared = F.sum("number_of_operations") if name == "blocks" else F.lit(None).cast("bigint")
        found = F.count(F.lit(1)) if name.endswith("_operations") else F.lit(0).cast("bigint")
        days = df.where("timestamp is not null").groupBy(utc_date("timestamp").alias("block_date"))
        parts.append(days.agg(declared.alias("declared"), found.alias("found"), F.sum(row_hash).alias("content")))
    states = reduce(DataFrame.unionByName, parts).groupBy("block_date").agg(
        F.sum("declared").alias("declared"), F.sum("found").alias("found"), F.sum("content").cast("string").alias("content")
    )
    return states.select(
        "block_date", "declared", "found", F.coalesce(F.col("declared") == F.col("found"), F.lit(False)).alias("published"), "content"
    )


def read_releases(spark: SparkSession, path: str) -> DataFrame:
    """All releases so far: one row per day and run that changed it."""
    try:
        return spark.read.schema(RELEASE).parquet(f"{path}/releases")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RELEASE)


def publish_days(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Publish the days whose operations match the declared counts; returns how each day stands.

    A day that fails the check doesn't stop the others; what an earlier run published
    for it stays.  Only days that changed since the last run are stored again.  Rows
    without a timestamp belong to no day and are left out.
    """
    states = day_states(tables).checkpoint()
    last = read_releases(spark, path).groupBy("block_date").agg(F.max_by("content", "version").alias("last"))
    changed = states.join(last, "block_date", "left").where("last is null or last <> content").drop("last").checkpoint()
    if not changed.isEmpty():
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        days = F.broadcast(changed.select("block_date"))  # one row per day
        for name, df in tables.items():
            rows = df.withColumn("block_date", utc_date("timestamp")).join(days, "block_date", "left_semi")
            rows.write.partitionBy("block_date").parquet(f"{path}/{name}/version={version}")
        changed.withColumn("version", F.lit(version)).repartition(1).write.mode("append").parquet(f"{path}/releases")
    return states.select(F.col("block_date").alias("date"), "declared", "found", "published")


def read_days(spark: SparkSession, path: str, name: str, columns: str, published: bool = True) -> DataFrame:
    """The published rows of a table, or those held back by the last check of their day.

    ``columns`` is the table's schema as DDL; ``block_date`` is added.
    """
    releases = read_releases(spark, path)
    if published:
        releases = releases.where("published")
    newest = releases.groupBy("block_date").agg(F.max(F.struct("version", "published")).alias("newest"))
    wanted = newest.where(F.col("newest.published") == published).select("block_date", "newest.version")
    rows = spark.read.schema(f"{columns}, version string, block_date date").parquet(f"{path}/{name}")
    return rows.join(F.broadcast(wanted), ["version", "block_date"], "left_semi").drop("version")
