"""Provider failover: take each day from the first provider that delivered it whole."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeledger.functions.columns import utc_date
from stakeledger.operators.flatten import distinct_blocks


class IncompleteDays(Exception):
    """Raised when some manifest day has no complete provider."""


def choose_providers(providers: list[DataFrame], manifest: DataFrame) -> DataFrame:
    """Per manifest day, the lowest-numbered complete provider and how many blocks it has.

    ``providers[i]`` is provider ``i + 1``.  A provider is complete for a day when it
    holds every level from the day's ``start_level`` to ``end_level``.  Each replica is
    read once, and only its levels and timestamps.  Returns ``block_date``,
    ``chosen_provider`` (NULL if none), ``block_count``, ``start_level`` and ``end_level``.
    """
    levels = reduce(
        DataFrame.unionByName,
        [
            p.select("level", utc_date("timestamp").alias("block_date"), F.lit(i + 1).cast("bigint").alias("provider"))
            for i, p in enumerate(providers)
        ],
    )
    inside = F.col("level").between(F.col("start_level"), F.col("end_level"))
    held = levels.join(manifest, "block_date").where(inside).distinct().groupBy("block_date", "provider").agg(
        F.count(F.lit(1)).alias("levels"), F.first("start_level").alias("lo"), F.first("end_level").alias("hi")
    )
    complete = held.where(F.col("levels") == F.col("hi") - F.col("lo") + 1)
    best = complete.groupBy("block_date").agg(
        F.min("provider").alias("chosen_provider"), F.min_by("levels", "provider").alias("block_count")
    )
    return manifest.join(best, "block_date", "left").select(
        "block_date", "chosen_provider", F.coalesce("block_count", F.lit(0)).alias("block_count"), "start_level", "end_level"
    )


def chosen_blocks(providers: list[DataFrame], choice: list[tuple[dt.date, int, int, int]]) -> DataFrame:
    """The blocks of each day ``(block_date, provider, first level, last level)`` from its provider alone.

    Level ranges are pushed down to the scans, so nested blocks of other days stay unread.
    """
    parts = []
    for number, provider in enumerate(providers, 1):
        ranges: list[list[int]] = []
        for _, _, lo, hi in sorted(row for row in choice if row[1] == number):
            if ranges and ranges[-1][1] == lo - 1:
                ranges[-1][1] = hi
            else:
                ranges.append([lo, hi])
        wanted = reduce(lambda a, b: a | b, [F.col("level").between(lo, hi) for lo, hi in ranges], F.lit(False))
        parts.append(distinct_blocks(provider.where(wanted)).withColumn("provider", F.lit(number).cast("bigint")))
    days = [F.lit(row[0]) for row in choice]
    blocks = reduce(DataFrame.unionByName, parts).withColumn("block_date", utc_date("timestamp"))
    return blocks.where(F.col("block_date").isin(days)) if days else blocks.limit(0)
