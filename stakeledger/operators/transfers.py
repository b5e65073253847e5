"""Transfer reports: rankings, daily volume, flows, contract calls, payouts and sketches.

A transfer is a ``transaction_operations`` row; top-level contents and
internal results (``internal_operation_index`` set) are both transfers.
Unless a report says otherwise, only rows with status exactly ``applied``
count, and repeated rows count every time they appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeledger.functions.columns import is_applied, utc_date
from stakeledger.operators.dedup import distinct_copies
from stakeledger.operators.ranking import top_k
from stakeledger.schemas import POSITION_KEY


def applied_transfers(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("status") == "applied")


def biggest_transactions(transactions: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` applied transfers with the largest amount, all columns; ties by position key."""
    return top_k(applied_transfers(transactions), "amount", k, tie_break=list(POSITION_KEY))


def transfer_volume_daily(transactions: DataFrame) -> DataFrame:
    """Per UTC day, top-level and internal apart: count, total and largest applied amount, and senders."""
    return applied_transfers(transactions).groupBy(
        utc_date("timestamp").alias("date"), F.col("internal_operation_index").isNotNull().alias("internal")
    ).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount").cast("bigint").alias("volume"),
        F.max("amount").alias("max_amount"),
        F.count_distinct("source").alias("senders"),
    )


def gas_usage_daily(transactions: DataFrame) -> DataFrame:
    """Per UTC day: top-level transaction contents, gas asked and used, storage and fees, by status.

    Internal results carry no fee or limits of their own, so only top-level
    contents count; identical repeated rows count once.
    """
    top = distinct_copies(transactions.where(F.col("internal_operation_index").isNull()))
    return top.groupBy(utc_date("timestamp").alias("date"), "status").agg(
        F.count(F.lit(1)).alias("contents"),
        F.coalesce(F.sum("gas_limit"), F.lit(0)).cast("bigint").alias("gas_limit"),
        F.coalesce(F.sum("consumed_gas"), F.lit(0)).cast("bigint").alias("consumed_gas"),
        F.coalesce(F.sum("storage_size"), F.lit(0)).cast("bigint").alias("storage_size"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast("bigint").alias("fees"),
    )


def whale_transfers_daily(transactions: DataFrame, threshold: int) -> DataFrame:
    """Per UTC day: applied transfers of at least ``threshold`` micro-units and how many accounts sent them.

    Identical repeated rows count once.
    """
    large = distinct_copies(applied_transfers(transactions).where(F.col("amount") >= threshold))
    return large.groupBy(utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount").cast("bigint").alias("volume"),
        F.count_distinct("source").alias("senders"),
        F.max("amount").alias("largest"),
    )


def sender_receiver_flows(transactions: DataFrame) -> DataFrame:
    """Applied value flow per (source, destination) pair; NULLs are values of their own."""
    return applied_transfers(transactions).groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount").cast("bigint").alias("amount"),
        F.min("level").alias("first_level"),
        F.max("level").alias("last_level"),
    )


def entrypoint(parameters: str = "parameters") -> Column:
    """Top-level ``entrypoint`` text of the call parameters, case kept; NULL if absent."""
    return F.get_json_object(F.col(parameters), "$.entrypoint")


def contract_calls(transactions: DataFrame) -> DataFrame:
    """Rows sent to a contract address (``KT1...``), top-level and internal."""
    return transactions.where(F.col("destination").startswith("KT1"))


def contract_call_stats(transactions: DataFrame) -> DataFrame:
    """Per contract and entry point: calls, applied calls, applied amount, distinct callers.

    Identical repeated rows count once.
    """
    calls = distinct_copies(contract_calls(transactions))
    applied = is_applied()
    return calls.groupBy("destination", entrypoint().alias("entrypoint")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.when(applied, 1).otherwise(0)).cast("bigint").alias("applied"),
        F.coalesce(F.sum(F.when(applied, F.col("amount"))), F.lit(0)).cast("bigint").alias("amount"),
        F.count_distinct("source").alias("callers"),
    )


def internal_call_fanout(transactions: DataFrame) -> DataFrame:
    """Per top-level contract call: internal operations emitted and the value they moved.

    Copies share their position, so the few columns needed are enough to count them once.
    """
    rows = transactions.select(*POSITION_KEY, "destination", "amount", "status").distinct()
    inner = F.col("internal_operation_index").isNotNull()
    per_call = rows.groupBy(*POSITION_KEY[:-1]).agg(
        F.max(F.when(~inner & F.col("destination").startswith("KT1"), F.col("destination"))).alias("destination"),
        F.count("internal_operation_index").alias("internal_ops"),
        F.sum(F.when(inner, F.col("amount"))).alias("internal_amount"),
        F.max(inner & ~is_applied()).alias("failed"),
    )
    return per_call.where(F.col("destination").isNotNull() & (F.col("internal_ops") > 0))


def baker_payout_batches(transactions: DataFrame, blocks: DataFrame, min_transfers: int = 5) -> DataFrame:
    """Operations in which one baker sends ``min_transfers`` or more top-level transfers.

    Identical repeated rows count once.  The set of bakers is the distinct
    non-NULL producers of blocks; it is joined by key, not broadcast blindly.
    """
    top = distinct_copies(transactions.where(F.col("internal_operation_index").isNull()))
    per_op = top.groupBy("operation_hash").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("source").alias("sources"),
        F.min("source").alias("source"),
        F.min("level").alias("level"),
        F.coalesce(F.sum(F.when(is_applied(), F.col("amount"))), F.lit(0)).cast("bigint").alias("paid"),
        F.count_distinct("destination").alias("recipients"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("source").alias("_with_source"),
    )
    bakers = blocks.where(F.col("baker").isNotNull()).select(F.col("baker").alias("source")).distinct()
    batches = per_op.where(
        (F.col("transfers") >= min_transfers)
        & (F.col("sources") == 1)
        & (F.col("_with_source") == F.col("_rows"))
    )
    return batches.join(bakers, "source", "left_semi").select(
        "operation_hash", "source", "level", "transfers", "paid", "recipients"
    )


# Sketches -------------------------------------------------------------------

#: Registers of a sketch, as a power of two: a standard error of about 0.8%.
SKETCH_BITS = 14


def distinct_estimate(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``key``, in one partially aggregated pass."""
    sketch = F.hll_sketch_agg(value, F.lit(SKETCH_BITS))
    return pairs.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimate"))


def approx_active_addresses_daily(transactions: DataFrame) -> DataFrame:
    """Estimated distinct senders and receivers per UTC day."""
    applied = applied_transfers(transactions).select(
        utc_date("timestamp").alias("date"), "source", "destination"
    )
    sides = applied.select("date", F.explode(F.array("source", "destination")).alias("address"))
    return distinct_estimate(sides, "date", "address").withColumnRenamed("estimate", "active_addresses")


def approx_amount_quantiles_daily(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: exact transfer count, approximate 50th, 90th and 99th amount percentiles.

    ``percentile_approx`` keeps a bounded summary per group with rank error
    about ``1 / accuracy``, and always returns an amount that occurs.
    """
    amounts = applied_transfers(transactions).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per_day = amounts.groupBy(utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("transfers"), q.alias("q")
    )
    return per_day.select(
        "date",
        "transfers",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_heavy_senders(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders of at least ``share`` of all applied transfers, with their transfer counts.

    Counts per sender come from a partially aggregated ``groupBy``; the total
    is a one-row aggregate attached by a scalar subquery, so nothing is
    collected to the driver.
    """
    applied = applied_transfers(transactions)
    per_source = applied.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    total = applied.select(F.count(F.lit(1))).scalar()
    return per_source.where(F.col("n") >= total * F.lit(share)).select(
        "source", F.col("n").cast("double").alias("est_transfers")
    )


def approx_distinct_callers_per_contract(transactions: DataFrame) -> DataFrame:
    """Per contract: exact calls (any status, repeats counted) and estimated distinct callers."""
    calls = contract_calls(transactions).select("destination", "source")
    counts = calls.groupBy("destination").agg(F.count(F.lit(1)).alias("calls"))
    callers = distinct_estimate(calls, "destination", "source").withColumnRenamed("estimate", "callers")
    return counts.join(callers, "destination").select("destination", "calls", "callers")


def token_movements(transactions: DataFrame) -> DataFrame:
    """Per contract and recipient: tokens moved by applied calls of the entry point ``transfer``.

    The moves are in the call's parameters, a list of pairs of a recipient and a
    quantity.  Elements of any other shape, and parameters that can't be read, move nothing.
    """
    calls = distinct_copies(transactions.where(is_applied() & F.col("destination").startswith("KT1")))
    call = calls.select("destination", "level", F.try_parse_json("parameters").alias("call")).where(
        F.try_variant_get("call", "$.entrypoint", "string") == "transfer"
    )
    moves = call.select("destination", "level", F.explode(F.try_variant_get("call", "$.value", "array<variant>")).alias("move"))
    args = moves.where(F.try_variant_get("move", "$.prim", "string") == "Pair").select(
        "destination", "level", F.try_variant_get("move", "$.args", "array<variant>").alias("args")
    ).where(F.size("args") == 2)
    shapes = (F.schema_of_variant(F.col("args")[0]) == "OBJECT<string: STRING>") & (
        F.schema_of_variant(F.col("args")[1]) == "OBJECT<int: STRING>"
    )
    pairs = args.where(shapes).select(
        F.col("destination").alias("contract"),
        F.try_variant_get(F.col("args")[0], "$.string", "string").alias("recipient"),
        F.try_variant_get(F.col("args")[1], "$.int", "string").alias("quantity"),
        "level",
    )
    return pairs.where(F.col("quantity").rlike(r"^-?[0-9]+\z")).groupBy("contract", "recipient").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(F.col("quantity").cast("decimal(38,0)")).alias("quantity"),
        F.max("level").alias("last_level"),
    )
