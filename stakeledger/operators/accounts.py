"""Account-level reports: first appearance, new accounts, contracts, reveals, statuses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeledger.functions.columns import utc_date
from stakeledger.operators.dedup import distinct_copies
from stakeledger.schemas import table_kind


def address_mentions(frames: dict[str, DataFrame]) -> DataFrame:
    """Every ``(address, level, timestamp)`` at which an operation names an address.

    An address is named by an activation's key hash; the source of reveals,
    delegations, originations and transactions; a transaction's destination;
    a delegation's delegate; and every originated contract.  Endorsements and
    votes do not count.  ``frames`` maps a kind to its table.
    """
    picks: list[DataFrame] = []

    def named(kind: str, col) -> None:
        if kind in frames:
            picks.append(frames[kind].select(col.alias("address"), "level", "timestamp"))

    named("activate_account", F.col("public_key_hash"))
    for kind in ("reveal", "delegation", "origination", "transaction"):
        named(kind, F.col("source"))
    named("transaction", F.col("destination"))
    named("delegation", F.col("delegate"))
    if "origination" in frames:
        picks.append(
            frames["origination"].select(
                F.explode("originated_contracts").alias("address"), "level", "timestamp"
            )
        )
    return reduce(DataFrame.unionByName, picks).where(F.col("address").isNotNull())


def account_first_seen(frames: dict[str, DataFrame]) -> DataFrame:
    """First level and its timestamp for every named address.

    ``min`` over a ``(level, timestamp)`` struct gives the lowest level with
    one partial aggregation per address.
    """
    mentions = address_mentions(frames)
    first = mentions.groupBy("address").agg(F.min(F.struct("level", "timestamp")).alias("f"))
    return first.select(
        "address", F.col("f.level").alias("first_level"), F.col("f.timestamp").alias("first_timestamp")
    )


def new_accounts_daily(frames: dict[str, DataFrame]) -> DataFrame:
    """Per UTC day: addresses first named that day, and how many of them are contracts."""
    first = account_first_seen(frames)
    return first.groupBy(utc_date("first_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("new_addresses"),
        F.sum(F.when(F.col("address").startswith("KT1"), 1).otherwise(0)).cast("bigint").alias("new_contracts"),
    )


def originated_contracts(originations: DataFrame) -> DataFrame:
    """Every contract created by an applied origination, with creator and creation details."""
    rows = distinct_copies(originations.where(F.col("status") == "applied"))
    return rows.select(
        F.explode("originated_contracts").alias("contract"),
        "level",
        "timestamp",
        "operation_hash",
        "source",
        "balance",
        "delegate",
    )


def status_counts_daily(frames: dict[str, DataFrame]) -> DataFrame:
    """Per UTC day, manager kind and status: top-level contents (identical repeats once)."""
    parts = []
    for kind, df in frames.items():
        parts.append(
            distinct_copies(df.where(F.col("internal_operation_index").isNull()))
            .select(utc_date("timestamp").alias("date"), F.lit(kind).alias("operation_kind"), "status")
        )
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("date", "operation_kind", "status").agg(F.count(F.lit(1)).alias("contents"))


def operation_counts_by_kind_daily(frames: dict[str, DataFrame]) -> DataFrame:
    """Per UTC day and kind: top-level and internal rows, repeats counted."""
    parts = []
    for kind, df in frames.items():
        parts.append(
            df.select(
                utc_date("timestamp").alias("date"),
                F.lit(table_kind(kind)).alias("operation_kind"),
                F.col("internal_operation_index").isNull().alias("top"),
            )
        )
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("date", "operation_kind").agg(
        F.sum(F.when(F.col("top"), 1).otherwise(0)).cast("bigint").alias("top_level"),
        F.sum(F.when(F.col("top"), 0).otherwise(1)).cast("bigint").alias("internal"),
    )


def unrevealed_spenders(frames: dict[str, DataFrame]) -> DataFrame:
    """``tz`` accounts whose first applied top-level spending comes before any applied reveal of their key.

    Spending is a transaction, delegation or origination.  Positions compare by
    the position key.  ``reveal_level`` is NULL when the account never revealed.
    """
    position = F.struct("level", "operation_group_index", "operation_index", "content_index")

    def first(kind: str) -> DataFrame:
        top = frames[kind].where((F.col("status") == "applied") & F.col("internal_operation_index").isNull())
        return top.where(F.col("source").rlike("^tz[123]")).groupBy("source").agg(F.min(position).alias("first"))

    spent = reduce(DataFrame.unionByName, [first(k) for k in ("transaction", "delegation", "origination")])
    spent = spent.groupBy("source").agg(F.min("first").alias("use"))
    revealed = first("reveal").withColumnRenamed("first", "reveal")
    late = F.col("reveal").isNull() | (F.col("use") < F.col("reveal"))
    return spent.join(revealed, "source", "left").where(late).select(
        "source", F.col("use.level").alias("first_use_level"), F.col("reveal.level").alias("reveal_level")
    )
