"""Descriptors, catalog helpers, parameterised checks and small column helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from stakeledger.__main__ import jobs, main
from stakeledger.functions.columns import calendar, funded, on_day, partition_label, record_to_json, through_day
from stakeledger.plans import catalog
from stakeledger.sources.descriptors import required_fields, struct_from_descriptor

DESCRIPTOR = [
    {"name": "level", "type": "INTEGER", "mode": "REQUIRED", "description": "Height from genesis"},
    {"name": "fitness", "type": "STRING", "mode": "REPEATED"},
    {
        "name": "account",
        "type": "RECORD",
        "fields": [{"name": "address", "type": "STRING"}, {"name": "tags", "type": "STRING", "mode": "REPEATED"}],
    },
    {"name": "entries", "type": "RECORD", "mode": "REPEATED", "fields": [{"name": "change", "type": "INTEGER"}]},
]


def test_descriptor_to_struct_keeps_nesting_modes_and_descriptions():
    st = struct_from_descriptor(DESCRIPTOR)
    assert st["level"].dataType == T.LongType() and not st["level"].nullable
    assert st["level"].metadata == {"comment": "Height from genesis"}
    assert st["fitness"].dataType == T.ArrayType(T.StringType())
    assert st["account"].dataType["tags"].dataType == T.ArrayType(T.StringType())
    assert st["entries"].dataType == T.ArrayType(T.StructType([T.StructField("change", T.LongType())]))
    assert required_fields(DESCRIPTOR) == ["level"]
    with pytest.raises(ValueError):
        struct_from_descriptor([{"name": "x"}])


def test_query_to_table_and_views(spark, tmp_path):
    out = catalog.query_to_table(
        spark, "SELECT id FROM range(5) WHERE id >= :lo", "stored_ids", str(tmp_path / "stored"), lo=2
    )
    assert sorted(r["id"] for r in out.collect()) == [2, 3, 4]
    view = catalog.create_or_replace_view(spark, "ids_view", "SELECT id * 2 AS twice FROM stored_ids")
    assert sorted(r["twice"] for r in view.collect()) == [4, 6, 8]
    view = catalog.create_or_replace_view(spark, "ids_view", "SELECT id FROM stored_ids WHERE id = 3")
    assert view.count() == 1


def test_day_filters_calendar_and_json(spark):
    df = spark.createDataFrame(
        [(dt.date(2018, 7, 1), 5, None), (dt.date(2018, 7, 2), -1, "x")], "block_date date, balance bigint, note string"
    )
    assert on_day(df, "2018-07-02").count() == 1 and through_day(df, "2018-07-01").count() == 1
    assert funded(df).count() == 1
    assert [r["date"] for r in calendar(spark, "2018-07-01", "2018-07-03").collect()] == [dt.date(2018, 7, 1), dt.date(2018, 7, 2)]
    assert calendar(spark, "2018-07-03", "2018-07-01").count() == 0
    js = df.select(record_to_json(["balance", "note"]).alias("j"), partition_label().alias("d")).collect()
    assert js[0]["j"] == '{"balance":5,"note":null}' and js[0]["d"] == "2018-07-01"


def test_command_line_lists_and_runs_jobs(spark, data_dir, tmp_path):
    assert {"largest_balances", "top_block_bakers", "flatten_operations"} <= set(jobs())
    assert main(["run", "top_block_bakers", f"{data_dir}/sf0.001", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["baker", "block_count"]
    assert main(["run", "no_such_job", f"{data_dir}/sf0.001", str(tmp_path / "x")]) == 2
