"""Strict loading of nested records: quirks that convert, damage at every depth, comments."""

from __future__ import annotations

import json

import pytest

from stakeledger.plans.nested import load_nested_records
from stakeledger.sources.strict import SchemaViolation

DESCRIPTOR = [
    {"name": "id", "type": "INTEGER", "mode": "REQUIRED", "description": "Number of the order"},
    {"name": "at", "type": "TIMESTAMP"},
    {"name": "tags", "type": "STRING", "mode": "REPEATED"},
    {
        "name": "lines", "type": "RECORD", "mode": "REPEATED", "description": "What was ordered",
        "fields": [
            {"name": "item", "type": "STRING", "mode": "REQUIRED"},
            {
                "name": "size", "type": "RECORD",
                "fields": [
                    {"name": "width", "type": "INTEGER", "mode": "REQUIRED", "description": "In millimetres"},
                    {"name": "steps", "type": "INTEGER", "mode": "REPEATED"},
                ],
            },
        ],
    },
]
# Made-up orders.
GOOD = {
    "id": "7", "at": "2018-07-01T10:00:00.000001Z", "tags": ["a", ""], "unknown": [1],
    "lines": [{"item": "box", "size": {"width": "5", "steps": [1, "2"], "unknown": {}}, "unknown": 1}, {"item": " [x"}],
}


def land(path, *records) -> str:
    path.mkdir(exist_ok=True)
    lines = [r if isinstance(r, str) else json.dumps(r) for r in records]
    (path / "orders.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_quirks_convert_and_comments_stay(spark, tmp_path):
    loaded = load_nested_records(spark, land(tmp_path / "in", GOOD, {"id": 8, "tags": None}), DESCRIPTOR, str(tmp_path / "orders"))
    first, second = sorted((r.asDict(True) for r in loaded.drop("at").collect()), key=lambda r: r["id"])
    boxes = [{"item": "box", "size": {"width": 5, "steps": [1, 2]}}, {"item": " [x", "size": None}]
    assert first == {"id": 7, "tags": ["a", ""], "lines": boxes}
    assert second == {"id": 8, "tags": [], "lines": []}
    lines = loaded.schema["lines"]
    assert loaded.schema["id"].metadata["comment"] == "Number of the order"
    assert lines.metadata["comment"] == "What was ordered"
    assert lines.dataType.elementType["size"].dataType["width"].metadata["comment"] == "In millimetres"


def changed(**size) -> dict:
    return {**GOOD, "lines": [{"item": "box", "size": {"width": 1, **size}}]}


@pytest.mark.parametrize(
    "record, column, violation",
    [
        ({**GOOD, "id": None}, "id", "missing_required"),
        ({**GOOD, "id": 1.5}, "id", "bad_type"),
        ({**GOOD, "tags": "a"}, "tags", "bad_type"),
        ({**GOOD, "tags": [{"a": 1}]}, "tags", "bad_type"),
        ({**GOOD, "lines": {"item": "box"}}, "lines", "bad_type"),
        ({**GOOD, "lines": ["box"]}, "lines", "bad_type"),
        ({**GOOD, "lines": [GOOD["lines"][0], {}]}, "lines.item", "missing_required"),
        ({**GOOD, "lines": [None]}, "lines.item", "missing_required"),
        ({**GOOD, "lines": [{"item": {"name": "box"}}]}, "lines.item", "bad_type"),
        ({**GOOD, "lines": [{"item": "box", "size": 5}]}, "lines.size", "bad_type"),
        (changed(width=None), "lines.size.width", "missing_required"),
        (changed(width="wide"), "lines.size.width", "bad_type"),
        (changed(steps=["1", "x"]), "lines.size.steps", "bad_type"),
        (json.dumps(GOOD)[:-1], None, "malformed_line"),
        (json.dumps(GOOD).replace('"', "'"), None, "malformed_line"),
    ],
)
def test_damage_at_any_depth_leaves_the_previous_table(spark, tmp_path, record, column, violation):
    table = str(tmp_path / "orders")
    load_nested_records(spark, land(tmp_path / "in", GOOD), DESCRIPTOR, table)
    with pytest.raises(SchemaViolation) as error:
        load_nested_records(spark, land(tmp_path / "in", GOOD, record), DESCRIPTOR, table)
    assert [(r["column_name"], r["violation"], r["lines"]) for r in error.value.rows] == [(column, violation, 1)]
    assert spark.read.parquet(table).count() == 1
