"""Loading of rare operation kinds, penalties, supply, shares and token moves on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stakeledger import schemas
from stakeledger.operators import ledger as L
from stakeledger.operators import rewards as RW
from stakeledger.operators import transfers as TR
from stakeledger.plans.load import load_operation_kinds
from stakeledger.sources.strict import SchemaViolation

NOON = dt.datetime(2018, 7, 1, 12, tzinfo=dt.timezone.utc)
POSITION = "level bigint, operation_group_index bigint, operation_index bigint, content_index bigint, internal_operation_index bigint"
OPS = (
    "level bigint, timestamp timestamp, block_hash string, branch string, signature string, operation_hash string, "
    "operation_group_index bigint, operation_index bigint, content_index bigint, internal_operation_index bigint, "
    "operation_kind string, status string, payload string"
)
SAMPLES = {"bigint": 7, "string": "a, \"b\"\n", "timestamp": "2018-07-01T12:00:00.000001Z", "array<bigint>": [1, 2], "array<string>": ["x"]}


def _op(kind, payload, place=0, status="applied"):
    return (5, NOON, "B", "br", "s", "o", 3, place, 0, None, kind, status, payload)


def test_every_kind_loads_with_its_declared_columns(spark, tmp_path):
    rows = []
    for kind, columns in schemas.KIND_COLUMNS.items():
        full = {name: SAMPLES[typ] for name, typ, _ in columns if name != "status"}
        rows += [_op(kind, json.dumps(full, indent=1), 0), _op(kind, "{}", 1), _op(kind, "no object", 2, None)]
    ops = spark.createDataFrame(rows, OPS)
    loaded = load_operation_kinds(spark, ops, schemas.ALL_KINDS, str(tmp_path / "land"), str(tmp_path / "tables"))
    assert len(loaded) == 18
    for kind, columns in schemas.KIND_COLUMNS.items():
        full, *bare = [r.asDict() for r in loaded[kind].orderBy("operation_index").collect()]
        assert full["block_date"] == dt.date(2018, 7, 1) and len(bare) == 2
        for name, typ, _ in columns:
            if name == "status":
                assert [full[name], bare[1][name]] == ["applied", None]
            elif typ == "timestamp":
                assert full[name].microsecond == 1
            else:
                assert full[name] == SAMPLES[typ], (kind, name)
                assert bare[0][name] == ([] if typ.startswith("array") else None)


def test_a_bad_value_leaves_the_previous_table_and_no_rows_make_an_empty_one(spark, tmp_path):
    land, tables = str(tmp_path / "land"), str(tmp_path / "tables")
    good = spark.createDataFrame([_op("vdf_revelation", '{"solution": "a"}')], OPS)
    load_operation_kinds(spark, good, ["vdf_revelation"], land, tables)
    bad = spark.createDataFrame([_op("set_deposits_limit", '{"limit": "many"}')], OPS)
    with pytest.raises(SchemaViolation):
        load_operation_kinds(spark, bad, ["set_deposits_limit"], land, tables)
    assert spark.read.parquet(f"{tables}/vdf_revelation_operations").count() == 1
    empty = load_operation_kinds(spark, good, ["preendorsement"], land, tables)["preendorsement"]
    assert empty.count() == 0 and empty.columns == schemas.names_of("preendorsement_operations") + ["block_date"]


def test_supply_covers_idle_days(spark):
    update = f"{POSITION}, balance_update_index bigint, type string, timestamp timestamp, status string, kind string, change bigint"
    days = [NOON, NOON + dt.timedelta(days=3)]
    paid = (1, None, None, None, None, 0, "block", days[0], None, "contract", 10)
    frozen = (2, None, None, None, None, 0, "block", days[1], None, "freezer", -4)
    failed = (2, None, None, None, None, 1, "block", days[1], "failed", "contract", 99)
    updates = spark.createDataFrame([paid, paid, frozen, failed], update)
    migrations = spark.createDataFrame([(days[0], 5), (days[0], 5), (None, 7), (days[1], None)], "timestamp timestamp, balance_change bigint")
    got = [tuple(r)[1:] for r in L.supply_daily(updates, migrations).orderBy("date").collect()]
    assert got == [(20, 0, 20, 20), (20, 0, 20, 0), (20, 0, 20, 0), (20, -4, 16, -4)]
    assert L.supply_daily(updates.limit(0), migrations.limit(0)).count() == 0


def test_shares_follow_the_start_of_the_cycle(spark):
    blocks = spark.createDataFrame([(0, 0), (9, 0), (10, 1), (19, 1), (20, 2)], "level bigint, cycle bigint")
    update = f"{POSITION}, balance_update_index bigint, type string, status string, kind string, contract string, delegate string, category string, change bigint"
    reward = lambda level, n: (level, None, None, None, None, 0, "block", None, "freezer", None, "b", "rewards", n)
    updates = spark.createDataFrame([reward(10, 100), reward(10, 100), reward(20, 10)], update)
    migrations = spark.createDataFrame([(0, "b", 50), (0, "x", 30), (0, "y", 20), (15, "x", 70)], "level bigint, address string, balance_change bigint")
    delegation = f"{POSITION}, source string, delegate string, status string"
    delegations = spark.createDataFrame(
        [(1, 3, 0, 0, None, "x", "b", "applied"), (1, 3, 1, 0, None, "y", "b", "applied"), (1, 3, 2, 0, None, "b", "b", "applied"),
         (12, 3, 0, 0, None, "y", None, "applied"), (13, 3, 0, 0, None, "x", "c", "failed")], delegation,
    )
    got = {tuple(r) for r in RW.delegator_reward_shares(blocks, updates, migrations, delegations).collect()}
    # In cycle 2 the baker also owns the 100 frozen in cycle 1.
    assert got == {(1, "b", "x", 30, 100, 100, 30), (1, "b", "y", 20, 100, 100, 20), (2, "b", "x", 100, 250, 10, 4)}


def test_only_well_formed_pairs_move_tokens(spark):
    pair = lambda to, n: {"prim": "Pair", "args": [{"string": to}, {"int": n}]}
    odd = [pair("r", 5), pair("r", "5\n"), pair(1, "5"), {"prim": "Pair", "args": [{"string": "r"}]}, {"prim": "pair"}, "Pair", None, [1]]
    calls = [
        {"entrypoint": "transfer", "value": [pair("r", "5"), pair("r", "5"), pair(" r", "-3"), *odd]},
        {"entrypoint": "Transfer", "value": [pair("r", "9")]},
        {"entrypoint": "transfer", "value": pair("r", "9")},
    ]
    rows = [(i, 3, 0, 0, None, "KT1a", "applied", json.dumps(c)) for i, c in enumerate(calls)]
    rows += [rows[0], (8, 3, 0, 0, None, "KT1a", "applied", "{"), (9, 3, 0, 0, None, "KT1a", "failed", rows[0][-1])]
    got = TR.token_movements(spark.createDataFrame(rows, f"{POSITION}, destination string, status string, parameters string"))
    assert {(r[0], r[1], r[2], int(r[3]), r[4]) for r in got.collect()} == {("KT1a", "r", 2, 10, 0), ("KT1a", " r", 1, -3, 0)}
