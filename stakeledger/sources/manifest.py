"""Day manifests: the first and last block level of each exported day.

One small text file per day folder, ``{root}/blocks_meta/block_date=D/``,
holding ``start,end``.  Reading the folder back gives typed integers with the
day from the folder name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_TABLE = "blocks_meta"


def write_manifest(ranges: DataFrame, root: str) -> None:
    """Store ``(block_date, start_level, end_level)`` rows as ``start,end`` text per day.

    Only the days in ``ranges`` are replaced.
    """
    text = ranges.select(
        "block_date",
        F.concat_ws(",", F.col("start_level").cast("string"), F.col("end_level").cast("string")).alias("value"),
    )
    (
        text.repartition(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("block_date")
        .text(f"{root.rstrip('/')}/{MANIFEST_TABLE}")
    )


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """All manifests as ``(block_date, start_level, end_level)`` integers."""
    raw = spark.read.schema("start_level bigint, end_level bigint, block_date date").csv(
        f"{root.rstrip('/')}/{MANIFEST_TABLE}"
    )
    return raw.select(F.col("block_date").cast("date").alias("block_date"), "start_level", "end_level")
