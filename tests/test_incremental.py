"""Incremental ingest, late-day refresh and streamed reports equal a full recomputation."""

from __future__ import annotations


import os
import tempfile

import pytest

from pyspark.sql import functions as F

from stakeledger import schemas
from stakeledger.functions.columns import utc_date
from stakeledger.operators import ledger as L
from stakeledger.plans.load import load_table
from stakeledger.plans import refresh
from stakeledger.plans.refresh import ingest_landing, late_day_refresh
from stakeledger.sources import landing
from stakeledger.sources.tables import read_table
from stakeledger.streaming import jobs as S
from tests.compare import sorted_rows


def _days(df):
    return sorted(r["d"] for r in df.select(utc_date("timestamp").alias("d")).distinct().collect())


def test_ingest_resumes_and_equals_full_load(spark, data_dir):
    table = "balance_updates"
    df = read_table(spark, os.path.join(data_dir, "odd"), table).select(*schemas.names_of(table))
    days = _days(df)
    root = tempfile.mkdtemp(prefix="run-")
    out, ck = os.path.join(root, "table"), os.path.join(root, "ck")
    half = days[: len(days) // 2]
    landing.write_days(df.where(utc_date("timestamp").isin(half)), os.path.join(root, "land"), table)
    ingest_landing(spark, os.path.join(root, "land"), table, out, ck)
    first = spark.read.parquet(out).count()
    ingest_landing(spark, os.path.join(root, "land"), table, out, ck)
    assert spark.read.parquet(out).count() == first
    landing.write_days(df.where(~utc_date("timestamp").isin(half)), os.path.join(root, "land"), table)
    ingest_landing(spark, os.path.join(root, "land"), table, out, ck)
    full = load_table(spark, os.path.join(root, "land"), table, os.path.join(root, "full"))
    assert sorted_rows(spark.read.parquet(out).collect()) == sorted_rows(full.select(*spark.read.parquet(out).columns).collect())
    assert spark.read.parquet(out).count() == df.count()


def test_late_refresh_equals_full_reload(spark, data_dir):
    table = "transaction_operations"
    tx = read_table(spark, os.path.join(data_dir, "odd"), table).select(*schemas.names_of(table))
    days = _days(tx)
    root = tempfile.mkdtemp(prefix="run-")
    land, out, state = os.path.join(root, "land"), os.path.join(root, "table"), os.path.join(root, "state")
    day = utc_date("timestamp")
    landing.write_days(tx.where(~day.isin(days[-2:])), land, table)
    late_day_refresh(spark, land, table, out, state)
    # new days arrive, one day is re-exported with fewer rows, one day becomes empty
    landing.write_days(tx.where(day.isin(days[-2:])), land, table)
    landing.write_days(tx.where((day == days[1]) & (F.col("operation_index") == 0)), land, table)
    landing.write_day(tx.limit(0), land, table, days[2])
    got = late_day_refresh(spark, land, table, out, state)
    full = load_table(spark, land, table, os.path.join(root, "full"))
    assert sorted_rows(got.collect()) == sorted_rows(full.select(*got.columns).collect())
    assert got.where(F.col("block_date") == F.lit(days[2])).count() == 0


def test_streamed_balances_equal_batch_balances(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    updates, migrations = read_table(spark, root, "balance_updates"), read_table(spark, root, "migrations")
    work = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(work, "src")
    for part in updates.randomSplit([0.5, 0.5], seed=3):
        part.coalesce(1).write.mode("append").parquet(src)
    got = S.ledger_balances(spark, src, os.path.join(work, "out"), os.path.join(work, "ck"), updates.schema, migrations)
    expected = L.balance_by_address(L.ledger_entries(updates, migrations)).select("address", "balance")
    assert sorted_rows(got.collect()) == sorted_rows(expected.collect())


def test_snapshots_absorb_the_changes(spark, tmp_path):
    out = str(tmp_path)

    def change(batch, rows):
        spark.createDataFrame(rows, "address string, balance long").write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch}")

    def current():
        rows = {tuple(r) for r in S.latest_per_key(spark, out, ["address"], ["balance"]).collect()}
        return rows, len(os.listdir(f"{out}/snapshot-parts"))

    change(0, [("a", 1), ("b", 1), (None, 1)])
    assert current() == ({("a", 1), ("b", 1), (None, 1)}, 1)
    change(0, [("d", 9)])  # the snapshot has absorbed this batch, so nobody reads it again
    change(1, [("a", None)])
    assert current() == ({("a", None), ("b", 1), (None, 1)}, 1)
    change(2, [("c", 2), (None, 3)])
    expected = {("a", None), ("b", 1), ("c", 2), (None, 3)}
    assert current() == (expected, 2)
    assert current() == (expected, 2)


def test_streamed_dedup_keeps_one_row_per_key(spark, data_dir):
    tx = read_table(spark, os.path.join(data_dir, "odd"), "transaction_operations")
    work = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(work, "src")
    tx.coalesce(1).write.parquet(src)
    tx.limit(50).coalesce(1).write.mode("append").parquet(src)
    got = S.dedup_operations(spark, src, os.path.join(work, "out"), os.path.join(work, "ck"), tx.schema)
    assert got.count() == tx.select(*schemas.POSITION_KEY).distinct().count()


def test_ingest_fails_on_a_bad_line_and_commits_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-")
    land = os.path.join(root, "land", "table_name=balance_updates", "block_date=2018-07-01")
    os.makedirs(land)
    with open(os.path.join(land, "part-0.json"), "w", encoding="utf-8") as fh:
        # Made-up lines: one valid update and one without its required change.
        fh.write(
            '{"level": 1, "timestamp": "2018-07-01T01:00:00Z", "block_hash": "B", "type": "block", "kind": "contract", "change": 3}\n'
            '{"level": 2, "timestamp": "2018-07-01T02:00:00Z", "block_hash": "B", "type": "block", "kind": "contract"}\n'
        )
    out, ck = os.path.join(root, "table"), os.path.join(root, "ck")
    with pytest.raises(Exception):
        ingest_landing(spark, os.path.join(root, "land"), "balance_updates", out, ck)
    assert not os.path.exists(out)


def test_refresh_and_ingest_keep_rows_that_lie_in_another_day_folder(spark, data_dir):
    table = "transaction_operations"
    tx = read_table(spark, os.path.join(data_dir, "odd"), table).select(*schemas.names_of(table))
    days = _days(tx)
    root = tempfile.mkdtemp(prefix="run-")
    land, out, ck = os.path.join(root, "land"), os.path.join(root, "table"), os.path.join(root, "ck")
    day = utc_date("timestamp")
    landing.write_days(tx, land, table)
    ingest_landing(spark, land, table, out, ck)
    # the first day's folder is exported again, with two rows of the second day
    stray = tx.where(day == days[1]).limit(2)
    landing.write_day(tx.where(day == days[0]).unionByName(stray), land, table, days[0])
    late_day_refresh(spark, land, table, out, os.path.join(root, "state"))
    landing.write_day(tx.where(day == days[0]).limit(1).unionByName(stray), land, table, days[0])
    got = ingest_landing(spark, land, table, out, ck)
    full = load_table(spark, land, table, os.path.join(root, "full"))
    assert sorted_rows(got.collect()) == sorted_rows(full.select(*got.columns).collect())
    assert got.where(F.col("block_date") == F.lit(days[1])).count() == tx.where(day == days[1]).count() + 2


def test_a_stop_between_write_and_commit_neither_loses_nor_repeats_rows(spark, data_dir, monkeypatch):
    table = "balance_updates"
    df = read_table(spark, os.path.join(data_dir, "odd"), table).select(*schemas.names_of(table))
    root = tempfile.mkdtemp(prefix="run-")
    land, out, ck = os.path.join(root, "land"), os.path.join(root, "table"), os.path.join(root, "ck")
    landing.write_days(df, land, table)
    reload_folders = refresh.reload_folders

    def stopped(*args):
        reload_folders(*args)
        raise RuntimeError("stopped before the batch was committed")

    monkeypatch.setattr(refresh, "reload_folders", stopped)
    with pytest.raises(Exception, match="stopped before"):
        ingest_landing(spark, land, table, out, ck)
    monkeypatch.setattr(refresh, "reload_folders", reload_folders)
    got = ingest_landing(spark, land, table, out, ck)
    assert sorted_rows(got.select(*df.columns).collect()) == sorted_rows(df.collect())


def test_a_stray_row_reloads_only_the_days_its_folder_feeds(spark, data_dir):
    table = "transaction_operations"
    tx = read_table(spark, os.path.join(data_dir, "odd"), table).select(*schemas.names_of(table))
    days = _days(tx)
    root = tempfile.mkdtemp(prefix="run-")
    land, out, state = os.path.join(root, "land"), os.path.join(root, "table"), os.path.join(root, "state")
    day = utc_date("timestamp")
    landing.write_days(tx, land, table)
    landing.write_day(tx.where(day == days[0]).unionByName(tx.where(day == days[1]).limit(2)), land, table, days[0])
    late_day_refresh(spark, land, table, out, state)

    def files() -> dict[str, list[str]]:
        return {d: sorted(os.listdir(os.path.join(out, d))) for d in os.listdir(out) if d.startswith("block_date=")}

    before = files()
    landing.write_day(tx.where(day == days[0]).limit(1), land, table, days[0])
    got = late_day_refresh(spark, land, table, out, state)
    assert {d for d, names in files().items() if names != before[d]} == {f"block_date={d}" for d in days[:2]}
    assert got.where(F.col("block_date") == F.lit(days[1])).count() == tx.where(day == days[1]).count()
