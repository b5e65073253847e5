"""Strict loading of landing files into day-partitioned tables, the view and the checks.

A load parses every line of a table's landing files exactly once, into a
staging Parquet copy that carries the typed columns and what is wrong with the
line.  Violations are then counted from the staging copy (a columnar read of one
column).  Only when every table of the load is clean are the tables replaced, so
a bad line anywhere leaves all previous tables as they were.  The staging copies
are made by the load itself and removed when it ends.

Tables of a database are replaced by new versions: each load writes folders of its
own, and the catalog names point to them once all are complete.  A load that stops
halfway leaves every previous table readable, and a query that is running keeps the
version it began with.  Older versions stay until the operator's retention removes
them.  Each table is partitioned by ``block_date``, the UTC date of the row's
``timestamp`` (not the folder the line came from).
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger import schemas
from stakeledger.functions.columns import utc_date
from stakeledger.operators import checks as C
from stakeledger.operators.flatten import operation_lines
from stakeledger.sources import landing, markers, seed
from stakeledger.sources.strict import SchemaViolation, parse_lines, typed_rows, violation_counts


class NotReady(Exception):
    """Raised when some table's landing file for the day has not arrived in time."""

    def __init__(self, missing: list):
        self.missing = missing
        super().__init__(f"not landed: {missing}")


def _iso(d) -> str:
    return d.isoformat() if isinstance(d, dt.date) else str(d)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (staging copies), through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def stage_table(spark: SparkSession, lines: DataFrame, table: str, staging: str, keep: list[str] | None = None) -> DataFrame:
    """Parse ``lines`` once into a staging Parquet copy, with their columns ``keep``; returns the staged frame."""
    parse_lines(lines, table, keep or []).write.mode("overwrite").parquet(staging)
    return spark.read.parquet(staging)


def load_table(
    spark: SparkSession,
    landing_root: str,
    table: str,
    table_path: str,
    work: str | None = None,
) -> DataFrame:
    """Strictly load one table's landing files (all days) and replace its table.

    Raises :class:`SchemaViolation` before anything is replaced.
    """
    work = work or f"{table_path.rstrip('/')}_staging-{uuid.uuid4().hex[:8]}"
    staged = stage_table(spark, landing.read_lines(spark, landing_root, table), table, work)
    try:
        rows = [r.asDict() for r in violation_counts(staged, table).collect()]
        if rows:
            raise SchemaViolation(rows)
        replace_partitioned(typed_rows(staged, table), table_path)
    finally:
        remove_own_dir(spark, work)
    return spark.read.schema(f"{schemas.ddl_of(table)}, block_date date").parquet(table_path)


def load_operation_kinds(
    spark: SparkSession, ops: DataFrame, kinds: list[str], landing_root: str, tables_root: str
) -> dict[str, DataFrame]:
    """Land flattened operations as JSON lines per kind and UTC day and load each kind into its own table.

    One write delivers all kinds, so the operations are flattened once.  A bad line
    fails its kind's load and leaves that kind's previous table; kinds without
    operations get an empty table.
    """
    landing.write_lines(operation_lines(ops, kinds).unionByName(_blank_lines(spark, ops, kinds)), landing_root)
    tables = [schemas.kind_table(kind) for kind in kinds]
    return {kind: load_table(spark, landing_root, t, f"{tables_root.rstrip('/')}/{t}") for kind, t in zip(kinds, tables)}


def _blank_lines(spark: SparkSession, ops: DataFrame, kinds: list[str]) -> DataFrame:
    """A blank line for each kind on each day with operations, so that every kind has landing files."""
    tables = F.array(*[F.lit(schemas.kind_table(kind)) for kind in kinds])
    days = ops.select(utc_date("timestamp").alias("block_date")).distinct()
    return days.select(F.lit("").alias("value"), F.explode(tables).alias("table_name"), "block_date")


def replace_partitioned(df: DataFrame, path: str) -> None:
    """Replace a whole table, partitioned by ``block_date``.

    No shuffle before the write: each task writes the days it holds (Spark
    sorts a task's rows by the partition column), so a large day is written
    by many tasks in parallel instead of one.
    """
    df.write.mode("overwrite").partitionBy("block_date").parquet(path)


def wait_for_landing(
    spark: SparkSession,
    landing_root: str,
    tables: list[str],
    ds,
    timeout_s: float = 0.0,
    poll_s: float = 60.0,
) -> None:
    """Wait until every table has a completion marker for ``ds``; raise :class:`NotReady` on timeout."""
    deadline = time.monotonic() + timeout_s
    while True:
        try:
            marks = markers.read_markers(spark, landing_root)
            missing = [
                (r["table_name"], r["block_date"])
                for r in markers.partition_readiness(marks, spark, tables, ds, ds).collect()
            ]
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            missing = [(t, _iso(ds)) for t in tables]
        if not missing:
            return
        if time.monotonic() >= deadline:
            raise NotReady(missing)
        time.sleep(poll_s)


def operations_view_sql(database: str, kinds: list[str]) -> str:
    """``CREATE OR REPLACE VIEW`` text stacking the envelope of every kind table."""
    cols = ", ".join(f"`{c}`" for c in schemas.ENVELOPE_COLUMNS)
    branches = [
        f"SELECT {cols}, block_date, '{kind}' AS operation_kind FROM `{database}`.`{schemas.kind_table(kind)}`"
        for kind in kinds
    ]
    return f"CREATE OR REPLACE VIEW `{database}`.`operations` AS\n" + "\nUNION ALL\n".join(branches)


def publish(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Let the catalog name of a table point to a new version; readers see the old one or the new one."""
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS SELECT * FROM parquet.`{path}`")


def load_versions(
    spark: SparkSession, sources: dict[str, DataFrame], db_path: str, database: str, parallel_tables: int = 4
) -> dict[str, str]:
    """Strictly load the landing lines of several tables and publish them together; returns their folders.

    Raises :class:`SchemaViolation`, with the violations of all tables, before anything is published.
    """
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging = f"{db_path}/_staging-{run}"
    paths = {t: f"{db_path}/{t}/version={run}" for t in sources}
    try:
        # Tables are independent jobs; a few run at once to keep the cluster busy.
        with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
            copies = pool.map(lambda t: stage_table(spark, sources[t], t, f"{staging}/{t}"), list(sources))
            staged = dict(zip(sources, copies))
            counted = pool.map(lambda t: [r.asDict() for r in violation_counts(staged[t], t).collect()], list(staged))
            violations = [row for rows in counted for row in rows]
            if violations:
                raise SchemaViolation(violations)

            def write(t: str) -> None:
                if t == "migrations":
                    typed_rows(staged[t], t, with_day=False).write.parquet(paths[t])
                else:
                    _write_version(typed_rows(staged[t], t), paths[t])

            list(pool.map(write, list(staged)))
    finally:
        remove_own_dir(spark, staging)
    for t, path in paths.items():
        publish(spark, database, t, path)
    return paths


def _write_version(rows: DataFrame, path: str) -> None:
    """Write a day-partitioned version; one without rows still has its columns."""
    if rows.isEmpty():
        rows.write.parquet(path)
    else:
        replace_partitioned(rows, path)


def verification_path(warehouse: str, database: str, ds) -> str:
    """Folder holding the stored check rows of a load through ``ds``."""
    return f"{warehouse.rstrip('/')}/{database}/_verification/ds={_iso(ds)}"


def load_and_verify(
    spark: SparkSession,
    landing_root: str,
    seed_path: str,
    warehouse: str,
    ds,
    kinds: list[str] | None = None,
    database: str = "chain",
    wait_timeout_s: float = 0.0,
    fail_on_check: bool = True,
    parallel_tables: int = 4,
) -> DataFrame:
    """Load the seed and every landing table, rebuild the view and run the three checks.

    Steps, in order: create the database if missing; wait until every
    table's file for ``ds`` has landed; load the seed unpartitioned; parse
    and validate every table into staging; publish new versions of all tables; create or
    replace the ``operations`` view; run the checks through ``ds`` and store
    their rows.  With ``fail_on_check`` a failing check raises
    :class:`~stakeledger.operators.checks.CheckFailed` after the rows are
    stored.  Returns the stored check rows.
    """
    kinds = list(kinds or schemas.DEFAULT_KINDS)
    tables = schemas.DAY_TABLES + [schemas.kind_table(k) for k in kinds]
    db_path = f"{warehouse.rstrip('/')}/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{db_path}'")
    wait_for_landing(spark, landing_root, tables, ds, wait_timeout_s)

    seed_lines = spark.read.option("pathGlobFilter", "*.json*").text(seed_path)
    sources = {"migrations": seed_lines.where(F.trim(F.col("value")) != "")}
    for t in tables:
        sources[t] = landing.read_lines(spark, landing_root, t)
    load_versions(spark, sources, db_path, database, parallel_tables)

    spark.sql(operations_view_sql(database, kinds))
    blocks = spark.table(f"`{database}`.`blocks`")
    operations = spark.table(f"`{database}`.`operations`")
    results_path = verification_path(warehouse, database, ds)
    C.run_checks(blocks, operations, ds).repartition(1).write.mode("overwrite").parquet(results_path)
    result = spark.read.parquet(results_path)
    if fail_on_check:
        C.raise_on_failure([r.asDict() for r in result.collect()])
    return result


def seed_migrations(spark: SparkSession, raw_path: str, seed_path: str, table_path: str) -> DataFrame:
    """Normalise raw migration arrays, write the seed and load the migrations table."""
    seed.write_seed(seed.normalize_migrations(seed.read_raw_migrations(spark, raw_path)), seed_path)
    return seed.load_seed(spark, seed_path, table_path)


def schema_violation_report(spark: SparkSession, landing_root: str, tables: list[str]) -> DataFrame:
    """Per table, column and violation: landing lines that break the declared schema.

    Nothing is written or replaced; no rows means every line is clean.
    """
    parts = [
        violation_counts(parse_lines(landing.read_lines(spark, landing_root, t), t), t) for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
