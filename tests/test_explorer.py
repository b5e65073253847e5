"""Address index, shared programs, traced funds and coin ages, against plain Python or results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stakeledger import schemas
from stakeledger.operators import coins as CO
from stakeledger.plans import reports
from stakeledger.sources.tables import read_table

POSITION = "level bigint, operation_group_index bigint, operation_index bigint, content_index bigint, internal_operation_index bigint"
TX = POSITION + ", timestamp timestamp, source string, destination string, status string, amount bigint, operation_hash string"
ORIGINATION = POSITION + ", status string, originated_contracts array<string>, script string"
UPDATE = POSITION + ", type string, balance_update_index bigint, timestamp timestamp, kind string, contract string, delegate string, status string, change bigint"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2018, 7, day, hour, tzinfo=dt.timezone.utc)


def position(row) -> tuple:
    return tuple((row[k] is not None, row[k] or 0) for k in schemas.POSITION_KEY)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_traced_funds_equal_one_pass_in_order(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    rows = read_table(spark, root, "transaction_operations").where("status = 'applied' and amount > 0").drop("parameters").collect()
    rows = sorted((r for r in rows if r["source"] and r["destination"]), key=position)
    account = max(rows, key=lambda r: r["amount"])["source"]
    since = reports.TRACED_SINCE.replace(tzinfo=None)
    reached = {}
    for r in rows:
        stolen = r["source"] == account and r["timestamp"] >= since
        if r["destination"] not in (account, *reached) and (stolen or (r["source"] in reached and r["source"] != account)):
            hops = 1 if r["source"] == account else reached[r["source"]][3] + 1
            reached[r["destination"]] = (r["source"], r["operation_hash"], r["level"], hops)
    assert reached
    assert {r[0]: tuple(r[1:]) for r in reports.trace_funds(spark, root).collect()} == reached


def ledger(spark, entries):
    """Balance updates of address ``a``, one level per entry."""
    rows = [(level, None, None, None, None, "block", 0, time, "contract", "a", None, None, value) for level, time, value in entries]
    return spark.createDataFrame(rows, UPDATE), spark.createDataFrame([], "level bigint, timestamp timestamp, address string, balance_change bigint")


def test_oldest_coins_are_spent_first(spark):
    entries = [(1, at(1), 10), (2, at(2), 5), (3, at(3), -12), (4, at(4), -8), (5, at(5), 9), (6, at(5, 1), -3), (7, at(6), 1), (8, at(6), -1)]
    day = lambda n: n and dt.date(2018, 7, n)
    got = {tuple(r) for r in CO.spent_coin_age(*ledger(spark, entries)).collect()}
    assert got == {(day(s), day(r), n) for s, r, n in [(3, 1, 10), (3, 2, 2), (4, 2, 3), (4, None, 5), (5, 5, 3)]}


def test_overdrawn_by_repeats_or_in_truth(spark):
    repeated = [(1, at(1), 10), (2, at(2), -6), (2, at(2), -6), (3, at(3), 4)]
    assert [tuple(r) for r in CO.overdrawn_addresses(*ledger(spark, repeated)).collect()] == [("a", 2, -2, True)]
    assert [tuple(r) for r in CO.overdrawn_addresses(*ledger(spark, [(1, at(1), 1), (4, at(2), -3)])).collect()] == [("a", 4, -2, False)]
    assert CO.overdrawn_addresses(*ledger(spark, [(1, at(1), 1), (1, at(1), -1)])).count() == 0
