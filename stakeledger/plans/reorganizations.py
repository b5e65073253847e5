"""Follow a chain whose node abandons its latest blocks for others.

The node delivers raw blocks in folders ``delivery_date=...``.  A delivery replaces every
block of earlier deliveries whose level is at or above its own lowest level.  So a block
is valid as long as its level lies below the lowest level of every later delivery, and
the lowest level of each delivery, one number a day, says which rows have gone.

:func:`follow_chain` therefore appends the rows of new blocks and stores those numbers
in one write, which changes the blocks, operations and balance updates together.
:func:`chain_table` reads a table without the rows of abandoned blocks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakeledger.operators.flatten import distinct_blocks, flatten_balance_updates, flatten_blocks, flatten_operations
from stakeledger.sources.state import latest_state, store_state
from stakeledger.streaming.jobs import read_stream, run_available

CHAIN_TABLES = {"blocks": flatten_blocks, "operations": flatten_operations, "balance_updates": flatten_balance_updates}
_PARTS_DDL = "part string, delivery_date date, lowest_level bigint"


def _without_abandoned(rows: DataFrame, parts: list[tuple]) -> DataFrame:
    """The rows of blocks that no later delivery of ``parts`` replaced."""
    lowest: dict = {}
    for _, day, level in parts:
        if day is not None:
            lowest[day] = min(level, lowest.get(day, level))
    ends, end = [], None
    for day in sorted(lowest, reverse=True):
        ends.append((day, end))
        end = lowest[day] if end is None else min(end, lowest[day])
    valid = rows.sparkSession.createDataFrame(ends, "delivery_date date, end_level bigint")
    kept = rows.join(F.broadcast(valid), "delivery_date")  # one row per delivery
    return kept.where("end_level is null or level < end_level").select(*rows.columns)


def _stored(spark: SparkSession, root: str, table: str, parts: list[tuple]) -> DataFrame:
    return spark.read.parquet(*sorted({f"{root.rstrip('/')}/{table}/{part}" for part, _, _ in parts}))


def chain_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``blocks``, ``operations`` or ``balance_updates`` of the valid chain, with their ``delivery_date``."""
    _, state = latest_state(spark, f"{root.rstrip('/')}/parts", _PARTS_DDL)
    parts = [tuple(r) for r in state.collect()]
    return _without_abandoned(_stored(spark, root, table, parts), parts)


def _append(blocks: DataFrame, root: str) -> None:
    """Add delivered blocks to the three tables; those that the tables hold already add nothing."""
    spark = blocks.sparkSession
    run, state = latest_state(spark, f"{root.rstrip('/')}/parts", _PARTS_DDL)
    parts = [tuple(r) for r in state.collect()] if state is not None else []
    part = f"part-{uuid.uuid4().hex}"
    blocks = blocks.where("level is not null and delivery_date is not null")
    lowest = blocks.groupBy("delivery_date").agg(F.min("level")).collect()
    if parts:
        held = _stored(spark, root, "blocks", parts).where(F.col("delivery_date").isin([day for day, _ in lowest]))
        blocks = blocks.join(held.select("delivery_date", "level"), ["delivery_date", "level"], "left_anti")
    parts += [(part, day, level) for day, level in lowest] or [(part, None, None)]
    # Deliveries no longer share a level once abandoned blocks are out.
    valid = distinct_blocks(_without_abandoned(blocks, parts))
    for table, flatten in CHAIN_TABLES.items():
        flatten(valid, keep=("delivery_date",)).write.parquet(f"{root.rstrip('/')}/{table}/{part}")
    store_state(spark.createDataFrame(parts, _PARTS_DDL), f"{root.rstrip('/')}/parts", run + 1)


def follow_chain(
    spark: SparkSession, source: str, root: str, checkpoint: str, schema: T.StructType, max_files: int | None = None
) -> None:
    """Take the deliveries that arrived below ``source`` since the last run with ``checkpoint`` into the tables at ``root``.

    ``schema`` is that of the raw blocks.  Deliveries count by their date, so it doesn't
    matter how their files are spread over batches.  A delivery that arrives twice, or
    a batch repeated after a stop, changes nothing.  Blocks without a level are left out.
    """
    delivered = T.StructType([*schema.fields, T.StructField("delivery_date", T.DateType())])
    if latest_state(spark, f"{root.rstrip('/')}/parts", _PARTS_DDL)[1] is None:
        _append(spark.createDataFrame([], delivered), root)
    stream = read_stream(spark, source, delivered, max_files)
    run_available(stream.writeStream.foreachBatch(lambda batch, _: _append(batch, root)), checkpoint)


def rows_per_block(spark: SparkSession, root: str) -> DataFrame:
    """Every valid block with its delivery and its number of rows in the other two tables."""
    report = chain_table(spark, root, "blocks").select("level", "block_hash", "delivery_date")
    for table, name in (("operations", "operations"), ("balance_updates", "updates")):
        counts = chain_table(spark, root, table).groupBy("level").agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "level", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return report
