"""Column expressions shared by many jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def utc_date(ts: str | Column = "timestamp") -> Column:
    """UTC calendar day of a timestamp (the session time zone is pinned to UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def ledger_address() -> Column:
    """Account a balance update belongs to.

    ``contract`` for contract updates; for every other kind (freezer rows) the
    delegate whose frozen balance moves, even when ``contract`` is also set.
    """
    return F.when(F.col("kind") == "contract", F.col("contract")).otherwise(F.col("delegate"))


def is_effective(status: str = "status") -> Column:
    """Updates that moved funds: no status (block and metadata updates) or applied."""
    return F.col(status).isNull() | (F.col(status) == "applied")


def is_applied(status: str = "status") -> Column:
    """Strictly applied rows; NULL status is not applied."""
    return F.coalesce(F.col(status) == "applied", F.lit(False))


def key_equal(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Null-safe equality of several key columns of two frames."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def length_or_zero(arr: Column) -> Column:
    """Number of elements of an array, 0 for a NULL array."""
    return F.coalesce(F.size(arr), F.lit(0))


def assert_condition(cond: Column, message: str) -> Column:
    """1 when ``cond`` holds, otherwise fail the query with ``message``.

    A NULL condition fails too, so checks over empty input do not pass.
    """
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.raise_error(F.lit(message)))


def _as_date(d: str | dt.date) -> Column:
    if isinstance(d, dt.date):
        d = d.isoformat()
    return F.to_date(F.lit(d))


def calendar(spark: SparkSession, start: str | dt.date, end_exclusive: str | dt.date) -> DataFrame:
    """One row per day ``start <= date < end_exclusive``; empty when the range is empty."""
    lo, hi = _as_date(start), _as_date(end_exclusive)
    days = F.when(lo < hi, F.sequence(lo, F.date_sub(hi, 1))).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias("date"))


def on_day(df: DataFrame, day, day_col: str = "block_date") -> DataFrame:
    """Rows of one day (a partition filter when ``day_col`` is the partition column)."""
    return df.where(F.col(day_col) == _as_date(day))


def through_day(df: DataFrame, day, day_col: str = "block_date") -> DataFrame:
    """Rows up to and including a day."""
    return df.where(F.col(day_col) <= _as_date(day))


def funded(balances: DataFrame) -> DataFrame:
    """Strictly positive balances."""
    return balances.where(F.col("balance") > 0)


def record_to_json(cols: list[str] | None = None) -> Column:
    """Each record as one JSON object text with explicit nulls and microsecond timestamps."""
    fields = [F.col(c) for c in cols] if cols else [F.col("*")]
    return F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )


def partition_label(day_col: str = "block_date") -> Column:
    """The ``YYYY-MM-DD`` folder label of a day."""
    return F.date_format(F.col(day_col), "yyyy-MM-dd")
