"""Structured Streaming jobs over file sources.

Every job reads its input folder as a stream (``maxFilesPerTrigger`` files
per micro-batch), keeps its progress and state in a checkpoint folder, and
runs with ``trigger(availableNow=True)``: each run processes what has landed
since the previous run and stops, and a run after a stop or failure resumes
from the checkpoint without losing or repeating input.

Aggregating jobs emit the groups a micro-batch changed (update mode) through
``foreachBatch`` into a changelog table with one folder per batch id.  A
retried batch overwrites its own folder, so the changelog is exactly-once.
The current state of a report is the latest changelog row of each key.  Snapshots
of that state absorb the changelog: a run reads the last one and newer changes.
Row-level jobs append to a Parquet file sink, whose commit log makes them
exactly-once on its own.

No job sets a watermark: late rows must still count, so state is kept for
every key; stateful jobs keep it in the RocksDB state store provider.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakeledger import schemas
from stakeledger.functions.columns import is_effective, ledger_address
from stakeledger.operators import flatten as FL
from stakeledger.schemas import POSITION_KEY
from stakeledger.sources.state import latest_state, store_state


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet folder as a stream; ``max_files`` limits the files of a micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is chosen.

    Jobs without a watermark keep one state entry per key for good; RocksDB
    holds such state off the JVM heap.  A query restarted from a checkpoint
    keeps the provider recorded in it.
    """
    current = spark.conf.get(_PROVIDER_KEY, None)
    if current in (None, "", _DEFAULT_PROVIDER):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def run_available(writer, checkpoint: str, sink: str | None = None) -> None:
    """Start a stream with ``availableNow``, wait for it to finish, re-raise its failure."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(sink) if sink else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _changelog_writer(out: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")

    return write


def latest_per_key(spark: SparkSession, out: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current state of a changelog: the row of each key from its latest batch.

    A new snapshot is stored once the changes since the last one are as many as its
    rows.  So a run reads at most about twice the current state, and all snapshots
    together hold no more rows than the changelog.
    """
    run, state = latest_state(spark, f"{out}/snapshots", "part string, next_batch bigint")
    part, next_batch = state.first() if state is not None else (None, 0)
    newer = spark.read.parquet(f"{out}/changes").where(F.col("batch_id") >= next_batch).select(*keys, *values, "batch_id")
    changes, last = newer.agg(F.count(F.lit(1)), F.max("batch_id")).first()
    rows, held = newer, 0
    if part is not None:
        snapshot = spark.read.parquet(f"{out}/snapshot-parts/{part}")
        rows, held = snapshot.unionByName(newer), snapshot.count()
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("s"), F.max("batch_id").cast("bigint").alias("batch_id")
    ).select(*keys, *[F.col(f"s.{v}").alias(v) for v in values], "batch_id")
    if changes and changes >= held:
        part = uuid.uuid4().hex
        latest.write.parquet(f"{out}/snapshot-parts/{part}")
        store_state(spark.createDataFrame([(part, last + 1)], "part string, next_batch bigint"), f"{out}/snapshots", run + 1)
        latest = spark.read.parquet(f"{out}/snapshot-parts/{part}")
    return latest.drop("batch_id")


def run_aggregate(agg: DataFrame, out: str, checkpoint: str, transform=None) -> None:
    """Run a streaming aggregation in update mode into a changelog at ``out``."""
    use_rocksdb_state(agg.sparkSession)
    writer = agg.writeStream.outputMode("update").foreachBatch(_changelog_writer(out, transform))
    run_available(writer, checkpoint)


# Reports --------------------------------------------------------------------

def blocks_per_baker_stream(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("baker").agg(
        F.count(F.lit(1)).alias("block_count"), F.max("level").alias("last_level")
    )


def chain_tip_stream(blocks: DataFrame) -> DataFrame:
    """Per level: rows and latest timestamp; the tip and counts follow from the changelog."""
    return blocks.groupBy("level").agg(
        F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("max_timestamp")
    )


def chain_tip_from_levels(levels: DataFrame) -> DataFrame:
    """One row: tip level, tip timestamp, block rows, distinct levels."""
    return levels.agg(
        F.max("level").alias("tip_level"),
        F.max("max_timestamp").alias("tip_timestamp"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("blocks"),
        F.count(F.lit(1)).alias("distinct_levels"),
    )


def hourly_transfer_volume_stream(transactions: DataFrame) -> DataFrame:
    """Applied transfers per UTC hour; late rows update their hour (no watermark)."""
    applied = transactions.where(F.col("status") == "applied")
    return applied.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount").cast("bigint").alias("volume")
    ).select(F.col("w.start").alias("window_start"), "transfers", "volume")


def ledger_balance_stream(updates: DataFrame) -> DataFrame:
    """Running balance per address group of the streamed effective updates."""
    entries = updates.where(is_effective()).select(ledger_address().alias("address"), F.col("change").alias("value"))
    return entries.groupBy("address").agg(F.sum("value").cast("bigint").alias("stream_balance"))


def with_migration_balance(migration_sums: DataFrame):
    """Batch transform: add the static migration credits to the updated stream balances."""

    def transform(batch: DataFrame) -> DataFrame:
        joined = batch.join(
            migration_sums, batch["address"].eqNullSafe(migration_sums["m_address"]), "left"
        )
        return joined.select(
            "address",
            "stream_balance",
            (F.col("stream_balance") + F.coalesce(F.col("m_balance"), F.lit(0))).cast("bigint").alias("balance"),
        )

    return transform


def migration_sums(migrations: DataFrame) -> DataFrame:
    return migrations.groupBy(F.col("address").alias("m_address")).agg(
        F.sum("balance_change").cast("bigint").alias("m_balance")
    )


def ledger_balances_current(spark: SparkSession, out: str, migrations: DataFrame) -> DataFrame:
    """Balances after the stream so far: changelog state plus migration-only addresses."""
    streamed = latest_per_key(spark, out, ["address"], ["balance"])
    sums = migration_sums(migrations)
    only_migrations = sums.join(
        streamed, sums["m_address"].eqNullSafe(streamed["address"]), "left_anti"
    ).select(F.col("m_address").alias("address"), F.col("m_balance").alias("balance"))
    return streamed.unionByName(only_migrations)


def dedup_operations_stream(ops: DataFrame) -> DataFrame:
    """First copy of every position key passes (grouping semantics: NULLs equal)."""
    return ops.dropDuplicates(list(POSITION_KEY))


def flatten_raw_stream(raw: DataFrame) -> DataFrame:
    """Flatten streamed raw blocks; a level seen before yields nothing."""
    return FL.flatten_operations(raw.dropDuplicates(["level"]))


def run_append(rows: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a row-level stream to a Parquet file sink (exactly-once via its commit log)."""
    use_rocksdb_state(rows.sparkSession)
    run_available(rows.writeStream.format("parquet").outputMode("append"), checkpoint, sink)


# Jobs -----------------------------------------------------------------------
#
# Each job takes its streamed input folder, an output folder and a checkpoint
# folder; it processes what has landed since its last run and returns the
# report as it stands after that run.

def blocks_per_baker(spark: SparkSession, source: str, out: str, checkpoint: str, schema: T.StructType) -> DataFrame:
    """Running block count and latest level per baker (NULL baker one group)."""
    run_aggregate(blocks_per_baker_stream(read_stream(spark, source, schema)), out, checkpoint)
    return latest_per_key(spark, out, ["baker"], ["block_count", "last_level"])


def chain_tip(spark: SparkSession, source: str, out: str, checkpoint: str, schema: T.StructType) -> DataFrame:
    """Tip level, tip timestamp, block rows and distinct levels of the block stream."""
    run_aggregate(chain_tip_stream(read_stream(spark, source, schema)), out, checkpoint)
    return chain_tip_from_levels(latest_per_key(spark, out, ["level"], ["rows", "max_timestamp"]))


def hourly_transfer_volume(spark: SparkSession, source: str, out: str, checkpoint: str, schema: T.StructType) -> DataFrame:
    """Applied transfers and volume per UTC hour; late rows still count."""
    run_aggregate(hourly_transfer_volume_stream(read_stream(spark, source, schema)), out, checkpoint)
    return latest_per_key(spark, out, ["window_start"], ["transfers", "volume"])


def ledger_balances(
    spark: SparkSession, source: str, out: str, checkpoint: str, schema: T.StructType, migrations: DataFrame
) -> DataFrame:
    """Every address group's ledger balance, updated after each micro-batch of balance updates."""
    sums = migration_sums(migrations)
    run_aggregate(
        ledger_balance_stream(read_stream(spark, source, schema)), out, checkpoint, with_migration_balance(sums)
    )
    return ledger_balances_current(spark, out, migrations)


def dedup_operations(spark: SparkSession, source: str, out: str, checkpoint: str, schema: T.StructType) -> DataFrame:
    """Operation rows with later copies of a position key dropped, appended to ``out``."""
    run_append(dedup_operations_stream(read_stream(spark, source, schema)), out, checkpoint)
    return spark.read.parquet(out)


def flatten_raw_blocks(spark: SparkSession, source: str, out: str, checkpoint: str, schema: T.StructType) -> DataFrame:
    """Flattened operation rows of streamed raw blocks, appended to ``out``."""
    run_append(flatten_raw_stream(read_stream(spark, source, schema)), out, checkpoint)
    return spark.read.parquet(out)
