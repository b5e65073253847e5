"""Flattening of nested raw blocks, and the day export read back through the strict loader."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stakeledger import schemas
from stakeledger.operators import flatten as FL
from stakeledger.plans.export import EmptyDay, backfill_export, export_day
from stakeledger.plans.load import load_table
from stakeledger.sources import manifest, markers
from stakeledger.sources.tables import read_table
from tests.compare import sorted_rows

RAW_DDL = (
    "level bigint, proto bigint, predecessor string, timestamp timestamp, validation_pass bigint, "
    "operations_hash string, fitness array<string>, context string, protocol string, chain_id string, "
    "block_hash string, nonce_hash string, consumed_gas bigint, baker string, voting_period_kind string, "
    "cycle bigint, cycle_position bigint, voting_period bigint, voting_period_position bigint, "
    f"expected_commitment boolean, balance_updates array<{schemas.UPDATE_DDL}>, "
    f"operations array<array<{schemas.OPERATION_DDL}>>"
)


def _upd(kind, contract, delegate, change, category=None):
    return (kind, contract, delegate, category, change)


def small_raw(spark):
    """Two levels (one repeated) with contents, internal results and updates on every level."""
    tx = json.dumps({"source": "tz1a", "destination": "KT1c", "fee": 10, "amount": 5, "parameters": None})
    internal = ("transaction", "applied", json.dumps({"source": "KT1c", "destination": "tz1b", "amount": 2}),
                [_upd("contract", "tz1b", None, 2)])
    content_tx = ("transaction", "applied", tx, [_upd("contract", "tz1a", None, -10)],
                  [_upd("contract", "tz1a", None, -5), _upd("contract", "KT1c", None, 5)], [internal, internal])
    content_rev = ("reveal", "applied", json.dumps({"source": "tz1a", "public_key": "edpk", "fee": 1}), [], [], [])
    endorse = ("endorsement", None, json.dumps({"delegate": "tz1d", "slots": [1, 2]}), [], [], [])
    op_manager = ("oM", "Bb", "sig", [content_rev, content_tx])
    op_endorse = ("oE", "Bb", "sig2", [endorse])
    head = lambda level, t: (level, 1, "Bp", t, 4, "L", ["01"], "C", "P", "N", f"B{level}", None, None,
                             "tz1d", "proposal", 0, level, 0, level, False)
    t1 = dt.datetime(2018, 7, 1, 8)
    t2 = dt.datetime(2018, 7, 2, 9)
    rows = [
        head(1, t1) + ([_upd("freezer", None, "tz1d", 16, "rewards")], [[op_endorse], [], [], [op_manager]]),
        head(2, t2) + ([], [[], [], [], []]),
    ]
    return spark.createDataFrame(rows + rows[:1], RAW_DDL)


def test_positions_and_counts(spark):
    raw = FL.distinct_blocks(small_raw(spark))
    ops = FL.flatten_operations(raw).collect()
    keys = sorted((r["level"], r["operation_group_index"], r["operation_index"], r["content_index"],
                   r["internal_operation_index"] if r["internal_operation_index"] is not None else -1, r["operation_kind"])
                  for r in ops)
    assert keys == [
        (1, 0, 0, 0, -1, "endorsement"),
        (1, 3, 0, 0, -1, "reveal"),
        (1, 3, 0, 1, -1, "transaction"),
        (1, 3, 0, 1, 0, "transaction"),
        (1, 3, 0, 1, 1, "transaction"),
    ]
    blocks = {r["level"]: r for r in FL.flatten_blocks(raw).collect()}
    assert blocks[1]["number_of_operations"] == 5 and blocks[1]["number_of_operation_groups"] == 4
    assert blocks[2]["number_of_operations"] == 0


def test_balance_update_places(spark):
    ups = FL.flatten_balance_updates(FL.distinct_blocks(small_raw(spark))).collect()
    by_type = {}
    for r in ups:
        by_type.setdefault(r["type"], []).append(r)
    assert sorted(by_type) == ["block", "internal_operation_result", "operation_metadata", "operation_result"]
    assert by_type["block"][0]["operation_hash"] is None and by_type["block"][0]["balance_update_index"] == 0
    assert all(r["status"] is None for r in by_type["operation_metadata"])
    assert sorted(r["balance_update_index"] for r in by_type["operation_result"]) == [0, 1]
    assert sorted(r["internal_operation_index"] for r in by_type["internal_operation_result"]) == [0, 1]


def test_split_types_payload_and_keeps_empty_arrays(spark):
    ops = FL.flatten_operations(FL.distinct_blocks(small_raw(spark)))
    parts = FL.split_by_operation_kind(ops, ["transaction", "endorsement", "origination"])
    tx = parts["transaction"].collect()
    assert len(tx) == 3 and {r["amount"] for r in tx} == {5, 2}
    assert parts["endorsement"].first()["slots"] == [1, 2]
    assert parts["origination"].count() == 0
    assert parts["transaction"].columns == schemas.names_of("transaction_operations")


def test_export_day_round_trip_and_rerun(spark):
    raw = small_raw(spark)
    root = tempfile.mkdtemp(prefix="run-")
    first = sorted(tuple(r) for r in export_day(spark, raw, root, "2018-07-01").collect())
    again = sorted(tuple(r) for r in export_day(spark, raw, root, "2018-07-01").collect())
    assert first == again
    counts = {r[0]: r[2] for r in first}
    assert counts["blocks"] == 1 and counts["transaction_operations"] == 3 and counts["ballot_operations"] == 0
    assert {r[3] for r in first} == {1} and {r[4] for r in first} == {1}
    loaded = load_table(spark, root, "transaction_operations", os.path.join(root, "t", "tx"))
    expected = FL.split_by_operation_kind(FL.flatten_operations(FL.distinct_blocks(raw)), ["transaction"])["transaction"]
    assert sorted_rows(loaded.drop("block_date").collect()) == sorted_rows(expected.collect())
    assert [tuple(r) for r in manifest.read_manifest(spark, root).collect()] == [(dt.date(2018, 7, 1), 1, 1)]
    with pytest.raises(EmptyDay):
        export_day(spark, raw, root, "2018-07-05")


def test_backfill_replaces_only_its_days_and_names_missing_ones(spark, caplog):
    raw = small_raw(spark)
    root = tempfile.mkdtemp(prefix="run-")
    out = backfill_export(spark, raw, root, "2018-06-30", "2018-07-03")
    assert sorted({r["block_date"] for r in out.collect()}) == [dt.date(2018, 7, 1), dt.date(2018, 7, 2)]
    assert "no blocks on 2018-06-30, 2018-07-03" in caplog.text
    marks = markers.read_markers(spark, root)
    assert marks.count() == 2 * (2 + len(schemas.DEFAULT_KINDS))
    before = sorted_rows(load_table(spark, root, "blocks", os.path.join(root, "t", "b")).collect())
    export_day(spark, raw, root, "2018-07-02")
    after = sorted_rows(load_table(spark, root, "blocks", os.path.join(root, "t", "b2")).collect())
    assert before == after


def test_flattened_counts_match_declared_counts(spark, data_dir):
    raw = FL.distinct_blocks(read_table(spark, os.path.join(data_dir, "sf0.01"), "raw_blocks"))
    declared = {r["level"]: r["number_of_operations"] for r in FL.flatten_blocks(raw).collect()}
    rows = FL.flatten_operations(raw).groupBy("level").count().collect()
    assert {r["level"]: r["count"] for r in rows} == {k: v for k, v in declared.items() if v}
    assert FL.flatten_operations(raw).where(F.col("operation_hash").isNull()).count() == 0
