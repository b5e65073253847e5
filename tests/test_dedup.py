"""Key-guided de-duplication equals a full distinct, also with NULL keys and conflicting copies."""

from __future__ import annotations

import os

from stakeledger.operators.dedup import UPDATE_KEY, distinct_copies
from stakeledger.operators.flatten import distinct_blocks
from stakeledger.operators.quality import deduplicate_operations, duplicate_rows_report
from stakeledger.sources.tables import read_table
from tests.compare import sorted_rows

DDL = "level bigint, operation_group_index bigint, operation_index bigint, content_index bigint, internal_operation_index bigint, v string"


def test_equals_distinct_on_hand_made_rows(spark):
    rows = [
        (1, 0, 0, 0, None, "a"),
        (1, 0, 0, 0, None, "a"),  # identical copy
        (1, 0, 0, 0, None, "b"),  # same key, different row
        (1, 0, 0, 0, 0, "a"),
        (2, 0, 0, 0, None, None),
        (2, 0, 0, 0, None, None),
        (None, 0, 0, 0, None, "x"),
        (None, 0, 0, 0, None, "x"),
    ]
    df = spark.createDataFrame(rows, DDL)
    assert sorted_rows(distinct_copies(df).collect()) == sorted_rows(df.distinct().collect())


def test_equals_distinct_on_odd_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    tx = read_table(spark, root, "transaction_operations")
    assert sorted_rows(distinct_copies(tx).collect()) == sorted_rows(tx.distinct().collect())
    bu = read_table(spark, root, "balance_updates")
    assert distinct_copies(bu, UPDATE_KEY).count() == bu.distinct().count()
    raw = read_table(spark, root, "raw_blocks")
    assert distinct_blocks(raw).count() == raw.select("level").distinct().count()


def test_conflicting_copies_go_to_quarantine(spark):
    rows = [(1, 0, 0, 0, None, "a"), (1, 0, 0, 0, None, "a"), (1, 0, 0, 1, None, "a"), (1, 0, 0, 1, None, "b")]
    cleaned, quarantine = deduplicate_operations(spark.createDataFrame(rows, DDL))
    assert [tuple(r) for r in cleaned.collect()] == [(1, 0, 0, 0, None, "a")]
    assert sorted(r["v"] for r in quarantine.collect()) == ["a", "b"]


def test_repeats_are_counted_from_digests_alone(spark):
    rows = [
        "1, null, timestamp'2018-07-01 10:00:00.000001', array('a', null)",
        "1, null, timestamp'2018-07-01 10:00:00.000001', array('a', null)",  # the only copy
        "1, '', timestamp'2018-07-01 10:00:00.000001', array('a', null)",
        "1, 'null', timestamp'2018-07-01 10:00:00.000001', array('a', null)",
        "1, null, timestamp'2018-07-01 10:00:00.000002', array('a', null)",
        "1, null, timestamp'2018-07-01 10:00:00.000001', array('a')",
        "1, null, timestamp'2018-07-01 10:00:00.000001', null",
    ]
    table = spark.sql("SELECT * FROM VALUES " + ", ".join(f"({r})" for r in rows) + " AS t(level, parameters, timestamp, slots)")
    report = duplicate_rows_report({"all": table, "none": table.limit(0)})
    assert [tuple(r) for r in report.collect()] == [("all", 7, 6, 1), ("none", 0, 0, 0)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "subquery" not in plan and "Join" not in plan  # each table is read once, and no rows are looked up again


def test_unique_rows_skip_the_wide_shuffle(spark, data_dir):
    tx = read_table(spark, os.path.join(data_dir, "sf0.01"), "transaction_operations")
    plan = distinct_copies(tx)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
