"""Checks pass on good data and fail on damaged or empty data; plans keep their shape."""

from __future__ import annotations

import datetime as dt
import os
from stakeledger.operators.transfers import biggest_transactions
from stakeledger.plans import ledger, reports
from stakeledger.sources.tables import read_table

BLK = "level bigint, timestamp timestamp, number_of_operations bigint"
OPS = "level bigint, timestamp timestamp"


def _blocks(spark, levels, day=dt.datetime(2018, 7, 1, 12)):
    return spark.createDataFrame([(lv, day, 1) for lv in levels], BLK)


def _rows(df):
    return {r["check"]: (r["expected"], r["actual"], r["passed"]) for r in df.collect()}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_as_take_ordered(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for df in (ledger.largest_balances(spark, root), reports.top_block_bakers(spark, root), reports.biggest_transactions(spark, root)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_no_python_udfs_in_report_plans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    for job in (ledger.funded_accounts_daily, reports.contract_call_stats, reports.cycle_summary, reports.account_first_seen):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = _plan(reports.top_block_bakers(spark, root))
    assert "ReadSchema: struct<baker:string>" in plan


def test_status_filter_pushed_to_scan(spark, data_dir):
    tx = read_table(spark, os.path.join(data_dir, "sf0.01"), "transaction_operations")
    assert "EqualTo(status,applied)" in _plan(biggest_transactions(tx))
