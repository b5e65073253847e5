"""Dropping identical repeats without shuffling every row.

Repeated rows share their key (the position key of an operation row, the
update key of a balance update), so a row whose key occurs once cannot be a
repeat.  The keys that occur more than once are found from the key columns
alone; rows with a unique key pass through an anti-join against that set
without moving their payload (parameters and scripts can be tens of
kilobytes), and only rows with a repeated key are de-duplicated in full.
The result is exactly ``df.distinct()``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeledger.schemas import POSITION_KEY

# Columns shared by copies of one balance update.
UPDATE_KEY = [
    "level",
    "type",
    "operation_group_index",
    "operation_index",
    "content_index",
    "internal_operation_index",
    "balance_update_index",
]


def distinct_copies(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """``df.distinct()``, computed by de-duplicating only the rows whose key repeats.

    Key columns compare null-safely, as grouping does.
    """
    key = [k for k in (key or POSITION_KEY) if k in df.columns]
    if not key:
        return df.distinct()
    repeated = (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
        .select(*[F.col(k).alias(f"_r_{k}") for k in key])
    )
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(repeated[f"_r_{k}"]) for k in key])
    once = df.join(repeated, cond, "left_anti")
    again = df.join(repeated, cond, "left_semi").distinct()
    return once.unionByName(again)
