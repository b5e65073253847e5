"""Strict loading: accepted quirks, each kind of violation, and no replacement on failure."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from stakeledger.plans.load import NotReady, load_table, schema_violation_report, wait_for_landing
from stakeledger.sources import markers
from stakeledger.sources.seed import normalize_migrations, read_raw_migrations
from stakeledger.sources.strict import SchemaViolation, parse_lines

GOOD = [
    '{"level": 1, "timestamp": "2018-07-01T10:00:00.123456Z", "block_hash": "B1", "type": "block",'
    ' "kind": "contract", "contract": "tz1a", "change": 5}',
    # quoted integers and an unknown field are accepted
    '{"level": "2", "timestamp": "2018-07-02T23:59:59.999999Z", "block_hash": "B2", "type": "block",'
    ' "kind": "freezer", "delegate": "tz1d", "change": "-3", "extra": {"x": 1}}',
]


def _land(root: str, day: str, lines: list[str]) -> None:
    folder = os.path.join(root, "table_name=balance_updates", f"block_date={day}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "balance_updates.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_clean_lines_load_typed(spark):
    root = tempfile.mkdtemp(prefix="run-")
    _land(root, "2018-07-01", GOOD)
    table = os.path.join(root, "out", "balance_updates")
    out = load_table(spark, root, "balance_updates", table)
    rows = sorted((r["level"], r["change"], r["kind"], str(r["block_date"])) for r in out.collect())
    assert rows == [(1, 5, "contract", "2018-07-01"), (2, -3, "freezer", "2018-07-02")]
    ts = sorted(r["timestamp"].microsecond for r in out.collect())
    assert ts == [123456, 999999]


def test_each_violation_is_counted(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up broken lines for the validator.
    bad = [
        '{"level": 3, "timestamp": "2018-07-01T10:00:00Z", "type": "block", "kind": "contract", "change": 1}',
        '{"level": "three", "timestamp": "2018-07-01T10:00:00Z", "block_hash": "B", "type": "block",'
        ' "kind": "contract", "change": 1}',
        '{"level": 4, "timestamp": "2018-07-01T10:00:00Z", "block_hash": "B", "type": "block",'
        ' "kind": "contract", "change": 1.5}',
        '{"level": 5, "timestamp": ',
        "[1, 2]",
        GOOD[0] + " trailing text",
        GOOD[0] + ", " + GOOD[1],
        GOOD[0].replace('"', "'"),
        GOOD[0].replace('"tz1a"', '{"address": "tz1a"}'),
        GOOD[0].replace("2018-07-01T10:00:00.123456Z", "2018"),
    ]
    _land(root, "2018-07-01", GOOD + bad)
    got = {
        (r["column_name"], r["violation"]): r["lines"]
        for r in schema_violation_report(spark, root, ["balance_updates"]).collect()
    }
    assert got == {
        ("block_hash", "missing_required"): 1,
        ("level", "bad_type"): 1,
        ("change", "bad_type"): 1,
        ("contract", "bad_type"): 1,
        ("timestamp", "bad_type"): 1,
        (None, "malformed_line"): 5,
    }


def test_failed_load_keeps_previous_table(spark):
    root = tempfile.mkdtemp(prefix="run-")
    _land(root, "2018-07-01", GOOD)
    table = os.path.join(root, "out", "balance_updates")
    load_table(spark, root, "balance_updates", table)
    _land(root, "2018-07-03", ['{"level": 9, "timestamp": "2018-07-03T01:00:00Z"}'])
    with pytest.raises(SchemaViolation):
        load_table(spark, root, "balance_updates", table)
    assert spark.read.parquet(table).count() == 2


def test_partition_comes_from_timestamp_not_folder(spark):
    root = tempfile.mkdtemp(prefix="run-")
    _land(root, "2018-07-05", GOOD)
    out = load_table(spark, root, "balance_updates", os.path.join(root, "out", "bu"))
    assert sorted(str(r["block_date"]) for r in out.collect()) == ["2018-07-01", "2018-07-02"]


def test_wait_for_landing_reports_missing_markers(spark):
    root = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(NotReady):
        wait_for_landing(spark, root, ["blocks"], "2018-07-01")
    day = dt.date(2018, 7, 1)
    marks = spark.createDataFrame([("blocks", day, 0)], "table_name string, block_date date, row_count bigint")
    markers.write_markers(marks, root)
    wait_for_landing(spark, root, ["blocks"], "2018-07-01")
    with pytest.raises(NotReady) as err:
        wait_for_landing(spark, root, ["blocks", "balance_updates"], "2018-07-01", timeout_s=0.2, poll_s=0.1)
    assert [t for t, _ in err.value.missing] == ["balance_updates"]


def test_seed_fails_on_unreadable_values(spark):
    good = {"level": 1, "timestamp": "2018-07-01T00:00:00Z", "block": "B", "kind": "invoice", "balanceChange": 5}
    for change in ({"balanceChange": "five"}, {"timestamp": "soon"}):  # made-up broken records
        path = os.path.join(tempfile.mkdtemp(prefix="run-"), "raw.json")
        with open(path, "w", encoding="utf-8") as fh:
            json.dump([good, good | change], fh)
        with pytest.raises(Exception):
            normalize_migrations(read_raw_migrations(spark, path)).collect()


def test_faults_are_listed_only_for_lines_that_have_some(spark):
    lines = [
        *GOOD,
        GOOD[0].replace('"tz1a"', '"{\\"looks\\": \\"nested\\"}"'),
        GOOD[0].replace('"tz1a"', '" [a"'),
        GOOD[0].replace('"tz1a"', '{"address": "tz1a"}'),  # made-up broken lines from here on
        GOOD[0].replace('"change": 5', '"change": "5x"'),
        GOOD[0].replace('"block_hash": "B1"', '"block_hash": null'),
    ]
    parsed = parse_lines(spark.createDataFrame([(line,) for line in lines], "value string"), "balance_updates")
    faults = [[tuple(f) for f in r["_faults"]] for r in parsed.collect()]
    assert faults == [[], [], [], [], [("contract", "bad_type")], [("change", "bad_type")], [("block_hash", "missing_required")]]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert "_texts" in plan  # plain fields are read in one pass, for their values and their faults
