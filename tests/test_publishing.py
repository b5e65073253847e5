"""Only verified days can be read, and a day stays readable whatever happens to later runs."""

from __future__ import annotations

import datetime as dt

import pytest

from stakeledger.plans import publishing as P

BLOCKS, OPS = "timestamp timestamp, number_of_operations bigint", "timestamp timestamp, operation_hash string"


def at(day: int) -> dt.datetime:
    return dt.datetime(2018, 7, day, 12, tzinfo=dt.timezone.utc)


def tables(spark, blocks, ops):
    return {
        "blocks": spark.createDataFrame([(at(d), n) for d, n in blocks], BLOCKS),
        "reveal_operations": spark.createDataFrame([(d and at(d), name) for d, name in ops], OPS),
    }


def readable(spark, path, published=True):
    rows = P.read_days(spark, path, "reveal_operations", OPS, published).collect()
    blocks = P.read_days(spark, path, "blocks", BLOCKS, published).collect()
    return sorted((r["block_date"].day, r["operation_hash"]) for r in rows), sorted(r["block_date"].day for r in blocks)


def test_days_are_published_together_or_held_back(spark, tmp_path):
    path = str(tmp_path / "out")
    first = tables(spark, [(1, 1), (1, 1), (2, 2), (3, 0)], [(1, "a"), (1, "a"), (2, "b"), (4, "c"), (None, "d")])
    stands = {r["date"].day: tuple(r)[1:] for r in P.publish_days(spark, first, path).collect()}
    assert stands == {1: (2, 2, True), 2: (2, 1, False), 3: (0, 0, True), 4: (None, 1, False)}
    assert readable(spark, path) == ([(1, "a"), (1, "a")], [1, 1, 3])
    assert readable(spark, path, published=False) == ([(2, "b"), (4, "c")], [2])

    P.publish_days(spark, first, path)  # the same rows again store nothing
    assert P.read_releases(spark, path).count() == 4 and readable(spark, path) == ([(1, "a"), (1, "a")], [1, 1, 3])

    second = tables(spark, [(1, 1), (2, 2), (3, 0)], [(1, "x"), (1, "y"), (2, "b"), (2, "e")])  # day 1 breaks, day 2 is complete
    P.publish_days(spark, second, path)
    assert readable(spark, path) == ([(1, "a"), (1, "a"), (2, "b"), (2, "e")], [1, 1, 2, 3])
    assert readable(spark, path, published=False)[0] == [(1, "x"), (1, "y"), (4, "c")]


def test_a_broken_run_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "out")
    P.publish_days(spark, tables(spark, [(1, 1)], [(1, "a")]), path)
    later = tables(spark, [(1, 1)], [(1, "b")])
    (tmp_path / "out" / "releases" / "_temporary").write_text("in the way")  # the last write fails
    with pytest.raises(Exception):
        P.publish_days(spark, later, path)
    (tmp_path / "out" / "releases" / "_temporary").unlink()
    assert readable(spark, path)[0] == [(1, "a")]
    P.publish_days(spark, later, path)
    assert readable(spark, path)[0] == [(1, "b")]
