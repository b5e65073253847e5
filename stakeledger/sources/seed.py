"""The protocol-migration seed.

Raw migration records arrive as JSON arrays of
``{level, timestamp, block, kind, account: {address}, balanceChange}``.
They are normalised to the ``migrations`` columns, written as JSON lines
(explicit nulls, microsecond timestamps, gzip accepted) and loaded as an
unpartitioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger import schemas
from stakeledger.sources.landing import json_writer
from stakeledger.sources.strict import assert_clean, parse_lines, typed_rows, violation_counts

RAW_MIGRATION_DDL = (
    "level bigint, timestamp string, block string, kind string, "
    "account struct<address:string>, balanceChange bigint"
)


def read_raw_migrations(spark: SparkSession, path: str) -> DataFrame:
    """Records of JSON-array files; each file is one array, files are read in parallel.

    A value that is not of its declared type fails the read.
    """
    return spark.read.schema(RAW_MIGRATION_DDL).option("multiLine", "true").option("mode", "FAILFAST").json(path)


def normalize_migrations(raw: DataFrame) -> DataFrame:
    """Rename to the table's columns; a missing or null account gives a NULL address."""
    given = F.col("timestamp").try_cast("timestamp")
    readable = F.col("timestamp").isNull() | given.isNotNull()
    return raw.select(
        "level",
        F.when(readable, given).otherwise(F.raise_error(F.concat(F.lit("not a timestamp: "), "timestamp"))).alias("timestamp"),
        F.col("block").alias("block_hash"),
        "kind",
        F.col("account.address").alias("address"),
        F.col("balanceChange").alias("balance_change"),
    )


def write_seed(migrations: DataFrame, path: str, compression: str | None = "gzip") -> None:
    """Write the seed as JSON lines with explicit nulls."""
    json_writer(migrations.select(*schemas.names_of("migrations")), compression).mode("overwrite").json(path)


def load_seed(spark: SparkSession, seed_path: str, table_path: str) -> DataFrame:
    """Validate the seed strictly and replace the unpartitioned migrations table."""
    lines = spark.read.option("pathGlobFilter", "*.json*").text(seed_path)
    lines = lines.where(F.trim(F.col("value")) != "")
    parsed = parse_lines(lines, "migrations")
    assert_clean(violation_counts(parsed, "migrations"))
    typed_rows(parsed, "migrations", with_day=False).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)
