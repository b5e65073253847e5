"""Provider failover as a job: choose a provider per day, store the blocks and the choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeledger.sources.failover import IncompleteDays, choose_providers, chosen_blocks


def daily_choice(spark: SparkSession, out: str) -> DataFrame:
    """The choice that a run stored under ``out``: a day without a complete provider has none and 0 blocks."""
    return spark.read.parquet(f"{out}/choice").select("block_date", "chosen_provider", "block_count")


def source_failover(
    spark: SparkSession, providers: list[DataFrame], manifest: DataFrame, out: str, strict: bool = True
) -> DataFrame:
    """Write each day's blocks from its chosen provider and the per-day choice under ``out``.

    Returns the stored choice rows.  With ``strict``, days without a complete
    provider raise :class:`IncompleteDays` after the choice is stored; :func:`daily_choice`
    then still reads it.
    """
    choose_providers(providers, manifest).write.mode("overwrite").parquet(f"{out}/choice")
    stored = spark.read.parquet(f"{out}/choice")
    days = [tuple(r) for r in stored.select("block_date", "chosen_provider", "start_level", "end_level").collect()]
    blocks = chosen_blocks(providers, [day for day in days if day[1] is not None])
    blocks.write.mode("overwrite").partitionBy("block_date").parquet(f"{out}/blocks")
    missing = [day[0] for day in days if day[1] is None]
    if strict and missing:
        raise IncompleteDays(f"no complete provider for {missing}")
    return daily_choice(spark, out)
