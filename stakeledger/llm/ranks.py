"""Positions within groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rank_within(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's position from 0 within the rows that share ``keys``.

    A group may hold any share of all rows.  A hash of the ``order`` columns
    deals each group into as many parts as there are shuffle partitions; rows
    are numbered within their part, and the sizes of the parts before it are
    added.  The order within a part follows ``order``; rows equal in it take
    consecutive positions.  Null keys form a group of their own.  A column
    called ``name`` is replaced.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.select(
        F.struct(*[c for c in df.columns if c != name]).alias("row"),
        F.struct(*keys).alias("key"),
        F.struct(*order).alias("place"),
        F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int").alias("part"),
    )
    sizes = dealt.groupBy("key", "part").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("key", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    numbered = dealt.withColumn("number", F.row_number().over(Window.partitionBy("key", "part").orderBy("place")))
    return numbered.join(before, ["key", "part"]).select("row.*", (F.col("before") + F.col("number") - 1).alias(name))


def rank_in_order(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's position from 0, by ``order``, within the rows that share ``keys``.

    Unlike :func:`rank_within`, positions follow ``order`` through the whole group.
    Each task numbers one range of it, and the sizes of the ranges before it are
    added.  The ranges are stored first, so that they stay the same.
    """
    ranged = df.repartitionByRange(*order).select(
        F.struct(*df.columns).alias("row"),
        F.struct(F.lit(0).alias("all"), *keys).alias("key"),
        F.struct(*order).alias("place"),
        F.spark_partition_id().alias("part"),
    ).checkpoint()
    sizes = ranged.groupBy("key", "part").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("key", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    numbered = ranged.withColumn("number", F.row_number().over(Window.partitionBy("key", "part").orderBy("place")))
    return numbered.join(before, ["key", "part"]).select("row.*", (F.col("before") + F.col("number") - 1).alias(name))
