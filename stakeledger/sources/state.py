"""Small states that a job keeps between its runs: a few rows beside the tables they describe."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_state(spark: SparkSession, path: str, ddl: str) -> tuple[int, DataFrame | None]:
    """The number and the rows of the last state stored below ``path``; 0 and none before the first."""
    try:
        stored = spark.read.schema(f"{ddl}, run bigint").parquet(path)
        last = stored.agg(F.max("run")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last, stored.where(F.col("run") == last).drop("run")) if last is not None else (0, None)


def store_state(state: DataFrame, path: str, run: int) -> None:
    """Store a state beside the earlier ones, so a stop while writing leaves the last complete one."""
    state.repartition(1).write.mode("overwrite").parquet(f"{path}/run={run}")
