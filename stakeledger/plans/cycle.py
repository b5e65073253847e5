"""The daily cycle: export the next day from raw blocks, load everything, verify through it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stakeledger import schemas
from stakeledger.plans.export import export_day
from stakeledger.plans.load import load_and_verify


def daily_cycle(
    spark: SparkSession,
    raw: DataFrame,
    landing_root: str,
    seed_path: str,
    warehouse: str,
    ds: str | dt.date,
    kinds: list[str] | None = None,
    database: str = "chain",
    fail_on_check: bool = True,
) -> DataFrame:
    """Export ``ds`` into the landing folder, then load and verify through ``ds``.

    The load starts only after every table's marker for ``ds`` exists, which
    the export has just written.  Returns the three check rows; with
    ``fail_on_check`` a failing check raises after they are stored.
    """
    kinds = list(kinds or schemas.DEFAULT_KINDS)
    export_day(spark, raw, landing_root, ds, kinds)
    return load_and_verify(
        spark, landing_root, seed_path, warehouse, ds, kinds, database, fail_on_check=fail_on_check
    )
