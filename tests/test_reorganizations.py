"""Tables follow the valid chain when the node replaces its latest blocks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stakeledger.plans import reorganizations as R
from tests.test_flatten_export import small_raw


def _deliver(raw, levels, day, folder):
    """One made-up delivery: copies of the block with operations at the given levels."""
    block = raw.where("level = 1").drop("level").limit(1)
    rows = block.select(F.explode(F.array(*[F.lit(x).cast("bigint") for x in levels])).alias("level"), "*")
    named = rows.withColumn("block_hash", F.concat_ws("/", F.lit("B"), "level", F.lit(day)))
    named.select(*raw.columns, F.lit(day).cast("date").alias("delivery_date")).write.mode("append").partitionBy("delivery_date").parquet(folder)


def _chain(spark, root):
    return sorted((r["level"], r["delivery_date"].day, r["operations"], r["updates"]) for r in R.rows_per_block(spark, root).collect())


@pytest.fixture
def places(tmp_path):
    return str(tmp_path / "in"), str(tmp_path / "tables"), str(tmp_path / "ck")


def test_later_deliveries_replace_blocks_with_all_their_rows(spark, places):
    raw, (source, root, ck) = small_raw(spark), places
    _deliver(raw, [1, 2, 3, 4, 4], "2018-07-01", source)
    R.follow_chain(spark, source, root, ck, raw.schema)
    assert [r[:2] for r in _chain(spark, root)] == [(1, 1), (2, 1), (3, 1), (4, 1)]
    _deliver(raw, [3, 5], "2018-07-02", source)  # level 4 goes without a successor
    _deliver(raw, [5, 6], "2018-07-03", source)
    R.follow_chain(spark, source, root, ck, raw.schema)
    expected = [(1, 1, 5, 10), (2, 1, 5, 10), (3, 2, 5, 10), (5, 3, 5, 10), (6, 3, 5, 10)]
    got = _chain(spark, root)
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert len({r[3] for r in got}) == 1 and got[0][3] > 0
    for table in R.CHAIN_TABLES:
        hashes = {r[0] for r in R.chain_table(spark, root, table).select("block_hash").distinct().collect()}
        assert hashes == {f"B/{level}/2018-07-0{day}" for level, day, _, _ in expected}
    _deliver(raw, [5, 6], "2018-07-03", source)
    R.follow_chain(spark, source, root, ck, raw.schema)
    assert _chain(spark, root) == got


def test_a_delivery_may_be_spread_over_batches(spark, places):
    raw, (source, root, ck) = small_raw(spark), places
    for levels, day in (([3, 4], "2018-07-01"), ([1, 2], "2018-07-01"), ([4], "2018-07-02")):
        _deliver(raw, levels, day, source)
    R.follow_chain(spark, source, root, ck, raw.schema, max_files=1)
    assert [r[:2] for r in _chain(spark, root)] == [(1, 1), (2, 1), (3, 1), (4, 2)]


@pytest.mark.parametrize("stopped_after_storing", [False, True])
def test_a_stop_neither_loses_nor_repeats_rows(spark, places, monkeypatch, stopped_after_storing):
    raw, (source, root, ck) = small_raw(spark), places
    _deliver(raw, [1, 2], "2018-07-01", source)
    R.follow_chain(spark, source, root, ck, raw.schema)
    before = _chain(spark, root)
    _deliver(raw, [2, 3], "2018-07-02", source)
    store = R.store_state

    def stopped(*args):
        if stopped_after_storing:
            store(*args)
        raise RuntimeError("stopped in the middle of a batch")

    monkeypatch.setattr(R, "store_state", stopped)
    with pytest.raises(Exception, match="stopped in the middle"):
        R.follow_chain(spark, source, root, ck, raw.schema)
    assert stopped_after_storing or _chain(spark, root) == before
    monkeypatch.setattr(R, "store_state", store)
    R.follow_chain(spark, source, root, ck, raw.schema)
    assert [r[:2] for r in _chain(spark, root)] == [(1, 1), (2, 2), (3, 2)]


def test_no_delivery_gives_empty_tables(spark, places):
    raw, (source, root, ck) = small_raw(spark), places
    raw.limit(0).withColumn("delivery_date", F.lit(None).cast("date")).write.parquet(source)
    R.follow_chain(spark, source, root, ck, raw.schema)
    assert _chain(spark, root) == []
