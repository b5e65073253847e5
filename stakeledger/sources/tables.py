"""Read the loaded tables of one dataset folder.

A dataset folder holds one Parquet table per name, ``{root}/{name}.parquet``.
Reads are lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One loaded table of the dataset at ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_kind(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The table of one operation kind."""
    return read_table(spark, root, schemas.kind_table(kind))


def kind_frames(spark: SparkSession, root: str, kinds: list[str]) -> dict[str, DataFrame]:
    return {kind: read_kind(spark, root, kind) for kind in kinds}


def stack_kinds(frames: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Union the given columns of several kind tables, tagged with ``operation_kind``.

    Columns a kind does not have are NULL in its rows.
    """
    parts = []
    for kind, df in frames.items():
        have = set(df.columns)
        cols = [F.col(c) if c in have else F.lit(None).alias(c) for c in columns]
        parts.append(df.select(*cols, F.lit(kind).alias("operation_kind")))
    return reduce(lambda a, b: a.unionByName(b), parts)
