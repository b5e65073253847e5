"""The double-entry ledger and the balances derived from it.

The ledger is every balance update that moved funds (status NULL or
``applied``) as a signed ``(timestamp, address, value)`` entry, plus every
protocol migration credit.  Repeated rows all count, and a NULL address is a
group of its own, exactly as a SQL ``GROUP BY`` treats it.

Balances are aggregated with map-side partial sums, so a hot address (one
baker holds a tenth of all updates) costs one partial row per task, not a
skewed shuffle partition.  Per-address windows only ever see one row per
address and active day, which bounds every window partition by the number of
days, not by the number of entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakeledger.functions.columns import calendar, is_effective, ledger_address, utc_date
from stakeledger.operators.dedup import UPDATE_KEY, distinct_copies
from stakeledger.operators.ranking import top_k


def _date_lit(d: str | dt.date):
    return F.to_date(F.lit(d.isoformat() if isinstance(d, dt.date) else d))


def ledger_entries(updates: DataFrame, migrations: DataFrame) -> DataFrame:
    """Every effective balance update and every migration as ``(timestamp, address, value)``."""
    from_updates = updates.where(is_effective()).select(
        "timestamp", ledger_address().alias("address"), F.col("change").alias("value")
    )
    from_migrations = migrations.select(
        "timestamp", "address", F.col("balance_change").alias("value")
    )
    return from_updates.unionByName(from_migrations)


def balance_by_address(ledger: DataFrame) -> DataFrame:
    """Balance and number of entries of every address group (64-bit sums; overflow raises)."""
    return ledger.groupBy("address").agg(
        F.sum("value").cast("bigint").alias("balance"), F.count(F.lit(1)).alias("entries")
    )


def largest_balances(ledger: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` address groups with the largest balance; ties by address."""
    balances = ledger.groupBy("address").agg(F.sum("value").cast("bigint").alias("balance"))
    return top_k(balances, "balance", k, tie_break=["address"])


def balance_distribution(ledger: DataFrame) -> DataFrame:
    """Address groups per order of magnitude of their balance, with the total they hold.

    Bucket ``k`` holds balances in ``[10^k, 10^(k+1))`` micro-units; zero,
    negative and NULL-address groups get buckets of their own (``zero``,
    ``negative``).  One aggregate over the per-address balances.
    """
    balances = ledger.groupBy("address").agg(F.sum("value").cast("bigint").alias("balance"))
    bucket = (
        F.when(F.col("balance") < 0, F.lit("negative"))
        .when(F.col("balance") == 0, F.lit("zero"))
        .otherwise(F.concat(F.lit("1e"), F.floor(F.log10(F.col("balance").cast("double"))).cast("string")))
    )
    return balances.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("addresses"),
        F.sum("balance").cast("bigint").alias("total_balance"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
    )


def balance_as_of(ledger: DataFrame, at: str | dt.datetime) -> DataFrame:
    """Balance of every address group counting only entries with ``timestamp <= at``."""
    at_col = F.lit(at).cast("timestamp") if isinstance(at, str) else F.lit(at)
    return (
        ledger.where(F.col("timestamp") <= at_col)
        .groupBy("address")
        .agg(F.sum("value").cast("bigint").alias("balance"))
    )


def daily_net_change(ledger: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Net change per address and UTC day with entries; days on or after ``as_of`` dropped."""
    entries = ledger.withColumn("date", utc_date("timestamp"))
    if as_of is not None:
        entries = entries.where(F.col("date") < _date_lit(as_of))
    return entries.groupBy("address", "date").agg(
        F.sum("value").cast("bigint").alias("balance_increment")
    )


def running_daily_balance(ledger: DataFrame, as_of: str | dt.date) -> DataFrame:
    """End-of-day balance per address and active day, with the next active day.

    ``next_date`` is ``as_of`` after the address's last active day.  One
    window specification serves both functions, so Spark plans a single
    exchange and sort for them.
    """
    daily = daily_net_change(ledger, as_of)
    w = Window.partitionBy("address").orderBy("date")
    return daily.select(
        "address",
        "date",
        F.sum("balance_increment")
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("bigint")
        .alias("balance"),
        F.coalesce(F.lead("date").over(w), _date_lit(as_of)).alias("next_date"),
    )


def daily_balances_dense(
    ledger: DataFrame, start: str | dt.date, as_of: str | dt.date
) -> DataFrame:
    """End-of-day balance of every address on every day from its first entry.

    Each validity interval ``[date, next_date)`` of the running balance is
    clipped to ``[start, as_of)`` and expanded with ``sequence``; empty
    intervals are dropped first, because ``sequence`` counts backwards when
    its start exceeds its stop.  This is a row expansion, not a range join.
    """
    lo = _date_lit(start)
    running = running_daily_balance(ledger, as_of)
    clipped = running.select(
        "address",
        "balance",
        F.greatest(F.col("date"), lo).alias("first_day"),
        F.date_sub(F.col("next_date"), 1).alias("last_day"),
    ).where(F.col("first_day") <= F.col("last_day"))
    return clipped.select(
        "address", F.explode(F.sequence("first_day", "last_day")).alias("date"), "balance"
    )


def calendar_interval_join(intervals: DataFrame, days: DataFrame) -> DataFrame:
    """Attach every calendar day ``date <= day < next_date`` to each balance interval.

    The literal range join of the daily-balance series; Spark plans it as a
    nested-loop join, so prefer :func:`daily_balances_dense` at scale.
    """
    cal = days.select(F.col("date").alias("day"))
    return intervals.join(
        cal, (intervals["date"] <= cal["day"]) & (cal["day"] < intervals["next_date"])
    ).select("address", F.col("day").alias("date"), "balance")


def addresses_per_day(daily_balances: DataFrame) -> DataFrame:
    """Funded address groups per day of a dense daily-balance series, newest first."""
    return (
        daily_balances.where(F.col("balance") > 0)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("address_count"))
        .orderBy(F.col("date").desc())
    )


def funded_accounts_daily(
    spark: SparkSession, ledger: DataFrame, start: str | dt.date, as_of: str | dt.date
) -> DataFrame:
    """Per day ``start <= d < as_of``: address groups whose end-of-day balance is positive.

    A sweep instead of a dense series: per address, the funded flag changes
    only on active days, so each active day contributes ``+1``/``-1``/``0``.
    Changes before ``start`` fold into ``start``.  The per-day changes are a
    small table (one row per day); a running sum over the calendar gives the
    count of every day, including idle ones.  Days with no funded address are
    left out; newest first.
    """
    lo = _date_lit(start)
    running = running_daily_balance(ledger, as_of)
    w = Window.partitionBy("address").orderBy("date")
    funded = F.when(F.col("balance") > 0, 1).otherwise(0)
    changes = (
        running.select("address", "date", funded.alias("funded"))
        .select(
            F.greatest(F.col("date"), lo).alias("date"),
            (F.col("funded") - F.lag("funded", 1, 0).over(w)).alias("delta"),
        )
        .where(F.col("delta") != 0)
        .groupBy("date")
        .agg(F.sum("delta").alias("delta"))
    )
    days = calendar(spark, start, as_of)
    per_day = days.join(changes, "date", "left").select(
        "date", F.coalesce(F.col("delta"), F.lit(0)).alias("delta")
    )
    counted = per_day.select(
        "date",
        F.sum("delta")
        .over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("bigint")
        .alias("address_count"),
    )
    return counted.where(F.col("address_count") > 0).orderBy(F.col("date").desc())


def supply_daily(updates: DataFrame, migrations: DataFrame) -> DataFrame:
    """Per UTC day: coins in existence, liquid and frozen, and how many the day issued (negative: destroyed).

    Identical repeated updates count once; entries without a timestamp are left out.
    Every day from the first to the last entry has a row.  The running sums see
    one row per day, so their single window partition stays small.
    """
    moved = distinct_copies(updates.where(is_effective() & F.col("timestamp").isNotNull()), UPDATE_KEY)
    entries = moved.select(
        utc_date("timestamp").alias("date"), (F.col("kind") == "contract").alias("is_liquid"), F.col("change").alias("value")
    ).unionByName(
        migrations.where(F.col("timestamp").isNotNull()).select(
            utc_date("timestamp").alias("date"), F.lit(True).alias("is_liquid"), F.col("balance_change").alias("value")
        )
    )
    changes = entries.groupBy("date").agg(
        F.sum(F.when(F.col("is_liquid"), F.col("value"))).alias("to_liquid"),
        F.sum(F.when(~F.coalesce("is_liquid", F.lit(False)), F.col("value"))).alias("to_frozen"),
    )
    next_day = F.lead("date", 1).over(Window.orderBy("date"))
    idle_until = F.coalesce(F.date_sub(next_day, 1), F.col("date"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(
        "date",
        idle_until.alias("until"),
        F.coalesce(F.sum("to_liquid").over(so_far), F.lit(0)).alias("liquid"),
        F.coalesce(F.sum("to_frozen").over(so_far), F.lit(0)).alias("frozen"),
        (F.coalesce("to_liquid", F.lit(0)) + F.coalesce("to_frozen", F.lit(0))).alias("change"),
    )
    return totals.select(
        F.explode(F.sequence("date", "until")).alias("day"), "date", "liquid", "frozen", "change"
    ).select(
        F.col("day").alias("date"),
        "liquid",
        "frozen",
        (F.col("liquid") + F.col("frozen")).alias("supply"),
        F.when(F.col("day") == F.col("date"), F.col("change")).otherwise(F.lit(0)).cast("bigint").alias("issued"),
    )
