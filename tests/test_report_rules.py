"""Report rules on small hand-made rows: orderings, first ballots, payouts, coverage, continuity."""

from __future__ import annotations

import datetime as dt

from stakeledger.operators import chain as CH
from stakeledger.operators import transfers as TR

T0 = dt.datetime(2018, 7, 1, 12)
POS = "level bigint, operation_group_index bigint, operation_index bigint, content_index bigint, internal_operation_index bigint"


def test_continuity_reports_missing_parent_and_mismatch(spark):
    blocks = spark.createDataFrame(
        [(0, "B0", "B0"), (1, "B1", "B0"), (2, "B2", "Bx"), (4, "B4", "B3")], "level bigint, block_hash string, predecessor string"
    )
    got = {r["level"]: r["problem"] for r in CH.chain_continuity_check(blocks).collect()}
    assert got == {2: "hash_mismatch", 4: "missing_parent"}


def test_payout_batches_need_five_transfers_from_one_baker(spark):
    def op(h, source, n, level=9):
        return [(level, 3, 0, i, None, h, source, f"tz1r{i}", 10, "applied") for i in range(n)]

    rows = op("oBig", "tz1baker", 5) + op("oSmall", "tz1baker", 4) + op("oOther", "tz1x", 6)
    rows += [(9, 3, 1, 0, None, "oMixed", "tz1baker", "tz1r", 1, "applied")] * 1
    rows += [(9, 3, 1, i + 1, None, "oMixed", "tz1y", f"tz1q{i}", 1, "applied") for i in range(5)]
    tx = spark.createDataFrame(rows, POS + ", operation_hash string, source string, destination string, amount bigint, status string")
    blocks = spark.createDataFrame([("tz1baker",), (None,)], "baker string")
    got = [tuple(r) for r in TR.baker_payout_batches(tx, blocks).collect()]
    assert got == [("oBig", "tz1baker", 9, 5, 50, 5)]


def test_internal_fanout_flags_failed_results(spark):
    rows = [
        (1, 3, 0, 0, None, "KT1c", 0, "applied"),
        (1, 3, 0, 0, 0, "tz1a", 4, "applied"),
        (1, 3, 0, 0, 1, "tz1b", 6, None),
        (2, 3, 0, 0, None, "KT1d", 0, "applied"),
        (3, 3, 0, 0, None, "tz1e", 1, "applied"),
        (3, 3, 0, 0, 0, "tz1f", 1, "applied"),
    ]
    tx = spark.createDataFrame(rows, POS + ", destination string, amount bigint, status string")
    got = [tuple(r) for r in TR.internal_call_fanout(tx).collect()]
    assert got == [(1, 3, 0, 0, "KT1c", 2, 10, True)]
