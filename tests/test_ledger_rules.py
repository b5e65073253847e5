"""Ledger rules on small hand-made rows, and the funded-count sweep against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stakeledger.functions.columns import calendar
from stakeledger.operators import ledger as L

UPD = (
    "level bigint, timestamp timestamp, block_hash string, type string, status string, "
    "kind string, contract string, delegate string, change bigint"
)
MIG = "level bigint, timestamp timestamp, block_hash string, kind string, address string, balance_change bigint"


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2018, 7, 1, hour) + dt.timedelta(days=day)


def test_status_and_address_rules(spark):
    updates = spark.createDataFrame(
        [
            (1, ts(0), "b", "operation_result", "applied", "contract", "tz1a", None, 10),
            (1, ts(0), "b", "operation_result", "failed", "contract", "tz1a", None, 1000),
            (1, ts(0), "b", "operation_metadata", None, "contract", "tz1a", None, -1),
            # a freezer row counts toward the delegate even when contract is set
            (1, ts(0), "b", "block", None, "freezer", "tz1a", "tz1d", 7),
            (1, ts(0), "b", "block", None, "freezer", None, None, 5),
            (1, ts(0), "b", "operation_result", "backtracked", "contract", "tz1a", None, 99),
            (1, ts(0), "b", "operation_result", "applied", "contract", "tz1a", None, 10),
        ],
        UPD,
    )
    migrations = spark.createDataFrame(
        [(0, ts(-2), "g", "bootstrap", "tz1a", 100), (0, ts(-2), "g", "bootstrap", None, 3)], MIG
    )
    got = {r["address"]: (r["balance"], r["entries"]) for r in L.balance_by_address(L.ledger_entries(updates, migrations)).collect()}
    assert got == {"tz1a": (119, 4), "tz1d": (7, 1), None: (8, 2)}


def _random_ledger(spark, seed: int):
    rnd = random.Random(seed)
    rows = []
    for _ in range(400):
        addr = rnd.choice(["tz1a", "tz1b", "tz1c", "KT1x", None])
        day = rnd.randint(-5, 40)
        rows.append((ts(day, rnd.randint(0, 23)), addr, rnd.randint(-50, 60)))
    return spark.createDataFrame(rows, "timestamp timestamp, address string, value bigint")


def _brute_funded(rows, start: dt.date, as_of: dt.date):
    out = {}
    day = start
    while day < as_of:
        bal = {}
        for t, a, v in rows:
            if t.date() <= day:
                bal[a] = bal.get(a, 0) + v
        n = sum(1 for b in bal.values() if b > 0)
        if n:
            out[day] = n
        day += dt.timedelta(days=1)
    return out


def test_funded_sweep_equals_brute_force(spark):
    for seed in (1, 2, 3):
        ledger = _random_ledger(spark, seed)
        start, as_of = dt.date(2018, 7, 1), dt.date(2018, 8, 1)
        rows = [(r[0], r[1], r[2]) for r in ledger.collect() if r[0].date() < as_of]
        got = L.funded_accounts_daily(spark, ledger, start, as_of).collect()
        assert [r["date"] for r in got] == sorted((r["date"] for r in got), reverse=True)
        assert {r["date"]: r["address_count"] for r in got} == _brute_funded(rows, start, as_of)


def test_dense_series_equals_interval_join(spark):
    ledger = _random_ledger(spark, 9)
    start, as_of = dt.date(2018, 7, 1), dt.date(2018, 8, 1)
    dense = L.daily_balances_dense(ledger, start, as_of)
    joined = L.calendar_interval_join(L.running_daily_balance(ledger, as_of), calendar(spark, start, as_of))
    key = lambda r: (r["address"] or "", r["date"], r["balance"])
    assert sorted(dense.collect(), key=key) == sorted(joined.collect(), key=key)
    assert dense.where(F.col("date") < F.lit(start)).count() == 0


def test_balance_as_of_excludes_later_entries(spark):
    ledger = spark.createDataFrame(
        [(ts(0), "a", 5), (ts(1), "a", 7), (ts(1, 0), "b", 1)], "timestamp timestamp, address string, value bigint"
    )
    got = {r["address"]: r["balance"] for r in L.balance_as_of(ledger, "2018-07-02 00:00:00").collect()}
    assert got == {"a": 5, "b": 1}
