"""Top-k reports.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
its own k best rows and only those reach the final merge, so a top-k never
moves more than ``k`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, k: int = 1000, tie_break: list[str | Column] | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (NULLs last), ties broken by ``tie_break``.

    Tie-break columns sort ascending with NULLs first, so the result is
    deterministic.
    """
    order = [F.col(by).desc_nulls_last()]
    for c in tie_break or []:
        col = F.col(c) if isinstance(c, str) else c
        order.append(col.asc_nulls_first())
    return df.orderBy(*order).limit(k)
