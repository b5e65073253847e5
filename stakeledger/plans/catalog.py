"""Catalog helpers: stored query results, views and parameterised SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_parameterized(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Run SQL with named parameters; table names bind through ``IDENTIFIER(:name)``."""
    return spark.sql(sql, args=args)


def query_to_table(spark: SparkSession, sql: str, destination: str | None = None, path: str | None = None, **args) -> DataFrame:
    """Run SQL and, if a destination table is given, store the result there (replacing it)."""
    df = run_parameterized(spark, sql, **args)
    if destination is None:
        return df
    writer = df.write.mode("overwrite")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(destination)
    return spark.table(destination)


def create_or_replace_view(spark: SparkSession, name: str, sql: str, temporary: bool = False, **args) -> DataFrame:
    """Create a view, or replace its query if it exists; returns the view as read from the catalog."""
    if temporary:
        run_parameterized(spark, sql, **args).createOrReplaceTempView(name)
    else:
        if args:
            raise ValueError("a stored view cannot keep parameters; bind them into the text")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


# Checks as parameterised SQL over any table name and day.
BLOCKS_COUNT_SQL = """
SELECT 'blocks_count' AS check, MAX(level) + 1 AS expected, COUNT(*) AS actual,
       COALESCE(MAX(level) + 1 = COUNT(*), false) AS passed
FROM IDENTIFIER(:blocks) WHERE to_date(timestamp) <= CAST(:ds AS DATE)
"""
BLOCKS_HAVE_LATEST_SQL = """
SELECT 'blocks_have_latest' AS check, CAST(1 AS BIGINT) AS expected, COUNT(*) AS actual, COUNT(*) >= 1 AS passed
FROM IDENTIFIER(:blocks) WHERE to_date(timestamp) = CAST(:ds AS DATE)
"""
OPERATIONS_COUNT_SQL = """
SELECT 'operations_count' AS check, d.declared AS expected, r.n AS actual, COALESCE(d.declared = r.n, false) AS passed
FROM (SELECT SUM(number_of_operations) AS declared FROM IDENTIFIER(:blocks) WHERE to_date(timestamp) <= CAST(:ds AS DATE)) d,
     (SELECT COUNT(*) AS n FROM IDENTIFIER(:operations) WHERE to_date(timestamp) <= CAST(:ds AS DATE)) r
"""
