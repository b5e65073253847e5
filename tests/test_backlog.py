"""Catching up a backlog, and tables that stay readable while they are replaced."""

from __future__ import annotations

import datetime as dt

import pytest

from stakeledger.plans import backlog, load
from stakeledger.plans.backlog import catch_up
from tests.test_flatten_export import small_raw

DAYS = [dt.date(2018, 6, 30), dt.date(2018, 7, 3)]


def test_states_and_a_second_run(spark, tmp_path):
    def run():
        rows = catch_up(spark, small_raw(spark), str(tmp_path / "land"), str(tmp_path / "wh"), *DAYS, database="catch_up_twice")
        return sorted(map(tuple, rows.collect()))

    first = run()
    assert len(first) == 20 * 4
    states = {(table, day.isoformat()): (state, count) for table, day, state, count in first}
    assert states["blocks", "2018-06-30"] == ("missing", None)
    assert states["transaction_operations", "2018-07-01"] == ("loaded", 3)
    assert states["balance_updates", "2018-07-02"] == ("empty", 0)
    assert states["vdf_revelation_operations", "2018-07-01"] == ("empty", 0)
    assert run() == first
    assert spark.table("catch_up_twice.operations").count() == 5


def test_no_blocks_at_all(spark, tmp_path):
    rows = catch_up(spark, small_raw(spark).limit(0), str(tmp_path / "land"), str(tmp_path / "wh"), *DAYS, database="catch_up_none")
    assert {r["state"] for r in rows.collect()} == {"missing"}


def test_a_stop_while_writing_leaves_every_previous_table(spark, tmp_path, monkeypatch):
    raw, places = small_raw(spark), (str(tmp_path / "land"), str(tmp_path / "wh"))
    catch_up(spark, raw.where("level = 1"), *places, *DAYS, database="catch_up_stopped")
    write, written = load._write_version, []

    def stopped(rows, path):
        if len(written) == 3:
            raise RuntimeError("stopped while writing")
        written.append(path)
        write(rows, path)

    monkeypatch.setattr(load, "_write_version", stopped)
    with pytest.raises(RuntimeError):
        catch_up(spark, raw, *places, *DAYS, database="catch_up_stopped")
    assert [spark.table(f"catch_up_stopped.{t}").count() for t in ("blocks", "balance_updates", "operations")] == [1, 6, 5]
    monkeypatch.setattr(load, "_write_version", write)
    backlog.catch_up(spark, raw, *places, *DAYS, database="catch_up_stopped")
    assert spark.table("catch_up_stopped.blocks").count() == 2
