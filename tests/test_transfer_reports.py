"""Transfer and voting reports on hand-made rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from stakeledger.operators import quality as Q
from stakeledger.operators import transfers as TR

POSITION = "level bigint, operation_group_index bigint, operation_index bigint, content_index bigint, internal_operation_index bigint"
TX = POSITION + ", timestamp timestamp, source string, destination string, status string, amount bigint"
UPDATE = POSITION + ", balance_update_index bigint, type string, kind string, contract string, change bigint"
NOON = dt.datetime(2018, 7, 1, 12, tzinfo=dt.timezone.utc)
DAY = dt.date(2018, 7, 1)


def _transfers(spark):
    rows = [
        (1, 3, 0, 0, None, NOON, "a", "b", "applied", 2_000_000_000),
        (1, 3, 0, 0, None, NOON, "a", "b", "applied", 2_000_000_000),  # a repeat
        (1, 3, 1, 0, None, NOON, "a", "c", "applied", 1_000_000_000),
        (1, 3, 2, 0, 0, NOON, "b", "c", "applied", 5),
        (1, 3, 3, 0, None, NOON, "c", "c", "applied", 9),
        (1, 3, 4, 0, None, NOON, "c", "a", "failed", 3_000_000_000),
    ]
    return spark.createDataFrame(rows, TX)


def test_large_transfers_count_repeats_once(spark):
    got = [tuple(r) for r in TR.whale_transfers_daily(_transfers(spark), 1_000_000_000).collect()]
    assert got == [(DAY, 2, 3_000_000_000, 1, 2_000_000_000)]


def test_volume_has_a_row_for_each_level(spark):
    got = {tuple(r) for r in TR.transfer_volume_daily(_transfers(spark)).collect()}
    assert got == {(DAY, False, 4, 5_000_000_009, 2_000_000_000, 2), (DAY, True, 1, 5, 5, 1)}


def test_reconciliation_sums_the_changes(spark):
    updates = [
        (1, 3, 0, 0, None, 0, "operation_result", "contract", "a", -2_000_000_000),
        (1, 3, 0, 0, None, 1, "operation_result", "contract", "b", 2_000_000_001),
        (1, 3, 0, 0, None, 2, "operation_result", "contract", "b", -1),
        (1, 3, 1, 0, None, 0, "operation_result", "contract", "a", -1_000_000_000),
    ]
    got = {tuple(r) for r in Q.transfer_reconciliation(_transfers(spark), spark.createDataFrame(updates, UPDATE)).collect()}
    assert got == {(1, 3, 1, 0, None, 1_000_000_000, -1_000_000_000, 0), (1, 3, 2, 0, 0, 5, 0, 0)}
