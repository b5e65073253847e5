"""Block-level reports: producers, day ranges, intervals, continuity and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeledger.functions.columns import is_applied, is_effective, utc_date
from stakeledger.operators.ranking import top_k


def blocks_per_baker(blocks: DataFrame) -> DataFrame:
    """Row count per baker; a NULL baker is one group."""
    return blocks.groupBy("baker").agg(F.count(F.lit(1)).alias("block_count"))


def top_block_bakers(blocks: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` bakers with the most blocks; ties by baker."""
    return top_k(blocks_per_baker(blocks), "block_count", k, tie_break=["baker"])


def block_range_for_date(blocks: DataFrame) -> DataFrame:
    """First and last level and the number of distinct levels of every UTC day, in one pass."""
    return blocks.groupBy(utc_date("timestamp").alias("block_date")).agg(
        F.min("level").alias("start_level"),
        F.max("level").alias("end_level"),
        F.count_distinct("level").alias("block_count"),
    )


def block_intervals(blocks: DataFrame) -> DataFrame:
    """Seconds since the parent block, for every block whose parent level exists."""
    cur = blocks.select("level", "timestamp", "baker")
    parent = blocks.select((F.col("level") + 1).alias("level"), F.col("timestamp").alias("parent_ts"))
    joined = cur.where(F.col("level") > 0).join(parent, "level")
    micros = F.unix_micros("timestamp") - F.unix_micros("parent_ts")
    return joined.select("level", (micros / F.lit(1_000_000.0)).alias("seconds"), "baker")


def chain_continuity_check(blocks: DataFrame) -> DataFrame:
    """Blocks above genesis whose parent level is missing or whose predecessor hash differs.

    When a level holds more than one row, every parent row that does not
    match is reported once for the level.
    """
    parent = blocks.select(
        (F.col("level") + 1).alias("level"), F.col("block_hash").alias("parent_hash")
    )
    child = blocks.where(F.col("level") > 0).select("level", "predecessor")
    joined = child.join(parent, "level", "left")
    problem = (
        F.when(F.col("parent_hash").isNull(), F.lit("missing_parent"))
        .when(F.col("predecessor") != F.col("parent_hash"), F.lit("hash_mismatch"))
    )
    return (
        joined.select("level", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .groupBy("level")
        .agg(F.min("problem").alias("problem"))
    )


def cycle_summary(blocks: DataFrame, updates: DataFrame) -> DataFrame:
    """Per cycle: level range, blocks, distinct bakers, blocks without baker, baker fees.

    Fees are summed per level first (map-side partial aggregation), so the
    join to the cycle of each level moves one row per level.
    """
    per_cycle = blocks.groupBy("cycle").agg(
        F.min("level").alias("first_level"),
        F.max("level").alias("last_level"),
        F.count(F.lit(1)).alias("blocks"),
        F.count_distinct("baker").alias("bakers"),
        F.sum(F.when(F.col("baker").isNull(), 1).otherwise(0)).cast("bigint").alias("no_baker"),
    )
    fee_rows = updates.where(
        (F.col("kind") == "freezer") & (F.col("category") == "fees") & is_effective()
    )
    fees_per_level = fee_rows.groupBy("level").agg(F.sum("change").alias("fees"))
    level_cycle = blocks.select("level", "cycle").distinct()
    fees_per_cycle = (
        fees_per_level.join(level_cycle, "level")
        .groupBy("cycle")
        .agg(F.sum("fees").cast("bigint").alias("fees"))
    )
    return per_cycle.join(fees_per_cycle, per_cycle["cycle"].eqNullSafe(fees_per_cycle["cycle"]), "left").select(
        per_cycle["cycle"],
        "first_level",
        "last_level",
        "blocks",
        "bakers",
        "no_baker",
        F.coalesce(F.col("fees"), F.lit(0)).cast("bigint").alias("fees"),
    )


def daily_chain_summary(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per UTC day with blocks: blocks, distinct bakers, declared operations, transfers, volume, fees."""
    per_day = blocks.groupBy(utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_distinct("baker").alias("bakers"),
        F.sum("number_of_operations").cast("bigint").alias("declared_operations"),
    )
    applied = is_applied()
    tx = transactions.groupBy(utc_date("timestamp").alias("date")).agg(
        F.sum(F.when(applied, 1).otherwise(0)).cast("bigint").alias("transfers"),
        F.sum(F.when(applied, F.col("amount")).otherwise(0)).cast("bigint").alias("volume"),
        F.sum(F.coalesce(F.col("fee"), F.lit(0))).cast("bigint").alias("fees"),
    )
    return per_day.join(tx, "date", "left").select(
        "date",
        "blocks",
        "bakers",
        "declared_operations",
        F.coalesce(F.col("transfers"), F.lit(0)).cast("bigint").alias("transfers"),
        F.coalesce(F.col("volume"), F.lit(0)).cast("bigint").alias("volume"),
        F.coalesce(F.col("fees"), F.lit(0)).cast("bigint").alias("fees"),
    )
