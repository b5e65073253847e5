"""Data-quality reports: repeats, position consistency, de-duplication and reconciliations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeledger.functions.columns import is_applied
from stakeledger.operators.dedup import UPDATE_KEY, distinct_copies
from stakeledger.schemas import POSITION_KEY

_OP_KEY = ["level", "operation_group_index", "operation_index"]
_CONTENT_KEY = _OP_KEY + ["content_index"]


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row, the same for rows that are equal in every column.

    The row is written as JSON with all its nulls and microseconds, so that rows of
    text, whole numbers, truth values, times and lists of them differ in it if they
    differ at all.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.unhex(F.sha2(F.to_json(F.struct(*df.columns), options), 256))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULLs equal, arrays element-wise) and repeats.

    Rows are told apart by their digests.  So each table is read once and 32 bytes of
    a row are moved, however long its parameters are and however many rows repeat.
    """
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(row_digest(df).alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            copies.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"), "rows", "distinct_rows")
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def operation_position_consistency(frames: dict[str, DataFrame]) -> DataFrame:
    """Operations whose rows disagree on the hash or whose positions have gaps.

    An operation is ``(level, operation_group_index, operation_index)`` across
    all kind tables.  Problems: ``hash_conflict`` (more than one hash),
    ``content_gap`` (content indexes not exactly ``0..m-1``), and
    ``internal_gap`` (for some content, internal indexes not ``0..j-1``).
    Every check is a distinct-count and a min/max per key, all partial
    aggregations.
    """
    rows = reduce(
        DataFrame.unionByName,
        [
            df.select(*_OP_KEY, "content_index", "internal_operation_index", "operation_hash")
            for df in frames.values()
        ],
    ).distinct()
    per_op = rows.groupBy(*_OP_KEY).agg(
        F.count_distinct("operation_hash").alias("hashes"),
        F.count_distinct("content_index").alias("contents"),
        F.min("content_index").alias("cmin"),
        F.max("content_index").alias("cmax"),
    )
    op_problems = per_op.select(
        *_OP_KEY,
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("hashes") > 1, F.lit("hash_conflict")),
                    F.when(
                        (F.col("cmin") != 0) | (F.col("cmax") != F.col("contents") - 1),
                        F.lit("content_gap"),
                    ),
                )
            )
        ).alias("problem"),
    )
    internal = rows.where(F.col("internal_operation_index").isNotNull())
    per_content = internal.groupBy(*_CONTENT_KEY).agg(
        F.count_distinct("internal_operation_index").alias("n"),
        F.min("internal_operation_index").alias("imin"),
        F.max("internal_operation_index").alias("imax"),
    )
    internal_problems = (
        per_content.where((F.col("imin") != 0) | (F.col("imax") != F.col("n") - 1))
        .select(*_OP_KEY, F.lit("internal_gap").alias("problem"))
        .distinct()
    )
    return op_problems.unionByName(internal_problems)


def deduplicate_operations(df: DataFrame, key: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split an operation table into one row per position key and a quarantine.

    Rows sharing the key (NULLs equal, as in grouping) are copies.  A key
    whose copies are identical keeps one of them; a key whose copies differ
    in any column goes whole to the quarantine.  Whole rows are compared, and
    moved, only where their key repeats.
    """
    key = key or list(POSITION_KEY)
    variants = distinct_copies(df, key)
    conflicting = variants.groupBy(*key).count().where("count > 1").select(*[F.col(k).alias(f"_c_{k}") for k in key])

    def in_conflict(rows: DataFrame) -> Column:
        return reduce(lambda a, b: a & b, [rows[k].eqNullSafe(conflicting[f"_c_{k}"]) for k in key])

    cleaned = variants.join(conflicting, in_conflict(variants), "left_anti")
    return cleaned, df.join(conflicting, in_conflict(df), "left_semi")


def fee_reconciliation(frames: dict[str, DataFrame], updates: DataFrame) -> DataFrame:
    """Top-level manager contents whose fee differs from the fee debit in the balance updates.

    The debit is minus the sum of ``operation_metadata`` contract updates of
    the content's source at the same content position.  Identical repeated
    rows of either side count once.  A NULL fee or a missing debit is 0.
    """
    contents = reduce(
        DataFrame.unionByName,
        [
            df.where(F.col("internal_operation_index").isNull())
            .select(*_CONTENT_KEY, "source", "fee", F.lit(kind).alias("operation_kind"))
            for kind, df in frames.items()
        ],
    ).distinct()
    debits = (
        distinct_copies(updates.where((F.col("type") == "operation_metadata") & (F.col("kind") == "contract")), UPDATE_KEY)
        .groupBy(*_CONTENT_KEY, F.col("contract").alias("source"))
        .agg((-F.sum("change")).cast("bigint").alias("debit"))
    )
    joined = contents.join(debits, _CONTENT_KEY + ["source"], "left")
    fee = F.coalesce(F.col("fee"), F.lit(0))
    debit = F.coalesce(F.col("debit"), F.lit(0)).cast("bigint")
    return joined.where(fee != debit).select(
        *_CONTENT_KEY, "operation_kind", F.col("fee"), debit.alias("debit")
    )


def transfer_reconciliation(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Applied transfers whose result updates do not move ``amount`` from source to destination.

    Only transfers of more than 0 between different accounts are checked;
    identical repeats of transfers and updates count once.  All result updates
    of an account at the transfer's position are summed; without any the
    change is 0.
    """
    key = list(POSITION_KEY)
    moved = (F.col("amount") > 0) & ~F.col("source").eqNullSafe(F.col("destination"))
    tx = transactions.where(is_applied() & moved).select(*key, "source", "destination", "amount").distinct()
    results = distinct_copies(updates.where(F.col("type").isin("operation_result", "internal_operation_result")), UPDATE_KEY)
    res = results.select(*key, "contract", "change")
    same = reduce(lambda a, b: a & b, [tx[k].eqNullSafe(res[k]) for k in key])

    def change_of(side: str) -> Column:
        return F.sum(F.when(F.col("contract") == F.col(side), F.col("change")).otherwise(0)).cast("bigint")

    sums = tx.join(res, same, "left").groupBy(*[tx[k] for k in key], "source", "destination", "amount").agg(
        change_of("source").alias("source_change"), change_of("destination").alias("destination_change")
    )
    wrong = (F.col("source_change") != -F.col("amount")) | (F.col("destination_change") != F.col("amount"))
    return sums.where(wrong).select(*key, "amount", "source_change", "destination_change")
