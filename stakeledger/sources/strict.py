"""Strict reading of JSON lines against declared fields, nested to any depth.

Spark's JSON reader is lenient: it ignores ``nullable=False``, turns a quoted integer
into NULL and accepts single quotes.  Here each line is parsed once into a variant,
which keeps the JSON type of every value.  The declared fields are then taken from it,
level by level, together with a list of what is wrong in the line:

* ``missing_required``: a required field is absent or null;
* ``bad_type``: a value is present but is not a value of the declared type
  (quoted integers are accepted, as they convert exactly);
* ``malformed_line``: the line is not exactly one JSON object.

Unknown fields are dropped.  A field inside a record is named by its path, as in
``operations.contents.kind``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeledger import schemas
from stakeledger.functions.columns import utc_date

FAULTS = "_faults"
_FAULT_LIST = "array<struct<column_name:string,violation:string>>"


class SchemaViolation(Exception):
    """Raised when landing files break the declared schema; nothing was written."""

    def __init__(self, rows: list):
        self.rows = rows
        detail = ", ".join(f"{r['table_name']}.{r['column_name']}:{r['violation']}={r['lines']}" for r in rows)
        super().__init__(f"schema violations: {detail}")


class Field(NamedTuple):
    """A declared field: a scalar of a Spark type, or a record if it has ``fields``."""

    name: str
    type: str = "string"
    required: bool = False
    repeated: bool = False
    fields: tuple[Field, ...] = ()

    @property
    def ddl(self) -> str:
        """The field's type as Spark SQL text."""
        inner = "struct<" + ",".join(f"`{f.name}`:{f.ddl}" for f in self.fields) + ">" if self.fields else self.type
        return f"array<{inner}>" if self.repeated else inner


def table_fields(table: str) -> list[Field]:
    """The declared columns of a flat table."""
    return [
        Field(name, typ.removeprefix("array<").removesuffix(">"), required, typ.startswith("array<"))
        for name, typ, required in schemas.columns_of(table)
    ]


def one_object(line: Column) -> Column:
    """The record of a line that is exactly one JSON object, else NULL."""
    rows = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    alone = F.try_variant_get(rows, "$[1]", "variant").isNull() & F.trim(line).startswith("{")
    return F.when(alone, F.try_variant_get(rows, "$[0]", "variant"))


def _member(record: Column, field: Field) -> Column:
    return F.try_variant_get(record, f"$['{field.name}']", "variant")


def _text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def _items(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _typed(value: Column, field: Field) -> Column:
    """The value as its declared type; a repeated field without values is an empty array."""
    if field.repeated:
        one = field._replace(repeated=False)
        return F.coalesce(F.transform(_items(value), lambda item: _typed(item, one)), F.array().cast(field.ddl))
    if field.fields:
        record = F.struct(*[_typed(_member(value, f), f).alias(f.name) for f in field.fields])
        return F.when(_text(value).isNotNull(), record)
    return _text(value).try_cast(field.type)


def _wrong_text(text: Column, typed: Column, field: Field) -> Column:
    """Whether a value that is no string, given as text, is not of the declared type."""
    wrong = text.isNotNull() & typed.isNull()
    if field.type == "timestamp":  # a year or a date alone converts, but is only part of one
        return wrong | ~text.rlike(r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d")
    return wrong


def _wrong_scalar(value: Column, field: Field) -> Column:
    text = _text(value)
    if field.type == "string":  # a nested value is no text, though it can be written as one
        return F.when(text.rlike(r"^\s*[\[{]"), F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)")).otherwise(False)
    return _wrong_text(text, text.try_cast(field.type), field)


def _fault(name: str | None, violation: str) -> Column:
    return F.struct(F.lit(name).cast("string").alias("column_name"), F.lit(violation).alias("violation"))


def _fault_list(*faults: Column) -> Column:
    return F.array_compact(F.array(*faults)).cast(_FAULT_LIST)


def _field_faults(value: Column, field: Field, name: str) -> Column:
    """Everything wrong with the value of one field, as an array of column paths and violations."""
    text = _text(value)
    missing = F.when(text.isNull(), _fault(name, "missing_required")) if field.required else F.lit(None)
    if field.repeated:
        items = _items(value)
        single = [missing, F.when(text.isNotNull() & items.isNull(), _fault(name, "bad_type"))]
        if field.fields:
            inner = F.flatten(F.transform(items, lambda item: _inner_faults(item, field, name)))
            return F.concat(_fault_list(*single), F.coalesce(inner, _fault_list()))
        wrong = F.exists(items, lambda item: F.coalesce(_wrong_scalar(item, field), F.lit(False)))
        return _fault_list(*single, F.when(wrong, _fault(name, "bad_type")))
    if field.fields:
        return F.when(text.isNull(), _fault_list(missing)).otherwise(_inner_faults(value, field, name))
    return _fault_list(missing, F.when(_wrong_scalar(value, field), _fault(name, "bad_type")))


def _is_sound(record: Column, text: Column, field: Field) -> Column:
    """Whether a plain field has no fault, from its value as ``text`` and its typed column.

    This is much cheaper than listing faults: only a string that begins like a nested
    value, or with white space, is looked up again for its JSON type.
    """
    if field.type == "string":
        wrong = F.when(text.substr(1, 1).rlike(r"[\s\[{]"), _wrong_scalar(_member(record, field), field)).otherwise(False)
    else:
        wrong = _wrong_text(text, F.col(f"`{field.name}`"), field)
    sound = ~F.coalesce(wrong, F.lit(False))
    return text.isNotNull() & sound if field.required else sound


def _record_faults(record: Column, fields: Sequence[Field], path: str = "") -> Column:
    return F.concat(*[_field_faults(_member(record, f), f, path + f.name) for f in fields])


def _inner_faults(value: Column, field: Field, name: str) -> Column:
    """What is wrong with a value that should be a record; a null among repeated ones lacks its required fields."""
    is_other = _text(value).isNotNull() & F.try_variant_get(value, "$", "map<string,variant>").isNull()
    return F.when(is_other, _fault_list(_fault(name, "bad_type"))).otherwise(_record_faults(value, field.fields, name + "."))


def parse_records(lines: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()) -> DataFrame:
    """The declared fields of each line ``value``, typed, with its faults in ``_faults``.

    Columns named in ``keep`` are passed on.  Faults are listed only for lines that have some.
    """
    parsed = lines.select(*keep, one_object(F.col("value")).alias("_record"))
    record = F.col("_record")
    plain = {f.name: F.col(f"_texts.`{f.name}`") for f in fields if not (f.repeated or f.fields)}
    texts = F.try_variant_get(record, "$", "struct<" + ",".join(f"`{name}`:string" for name in plain) + ">")
    typed = [(plain[f.name].try_cast(f.type) if f.name in plain else _typed(_member(record, f), f)).alias(f.name) for f in fields]
    read = parsed.select(*keep, record, texts.alias("_texts")).select(*keep, record, "_texts", *typed)
    sound = [
        _is_sound(record, plain[f.name], f) if f.name in plain else F.size(_field_faults(_member(record, f), f, f.name)) == 0
        for f in fields
    ]
    malformed = _fault_list(_fault(None, "malformed_line"))
    faults = F.when(record.isNull(), malformed).when(reduce(and_, sound), _fault_list()).otherwise(_record_faults(record, fields))
    return read.select(*keep, *[F.col(f"`{f.name}`") for f in fields], faults.alias(FAULTS))


def parse_lines(lines: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """The typed columns of a flat table, ``_faults``, and ``block_date``, the UTC date of ``timestamp``."""
    parsed = parse_records(lines, table_fields(table), keep)
    return parsed.withColumn("block_date", utc_date("timestamp")) if "timestamp" in parsed.columns else parsed


def typed_rows(parsed: DataFrame, table: str, with_day: bool = True) -> DataFrame:
    names = schemas.names_of(table)
    if with_day and "block_date" in parsed.columns:
        names = names + ["block_date"]
    return parsed.select(*names)


def violation_counts(parsed: DataFrame, table: str) -> DataFrame:
    """``(table_name, column_name, violation, lines)`` for every violation that occurs."""
    faulty = parsed.where(F.size(FAULTS) > 0).select(F.explode(F.array_distinct(FAULTS)).alias("fault"))
    return faulty.groupBy("fault").agg(F.count(F.lit(1)).alias("lines")).select(
        F.lit(table).alias("table_name"), "fault.column_name", "fault.violation", "lines"
    )


def assert_clean(violations: DataFrame) -> None:
    """Raise :class:`SchemaViolation` when any violation was counted.

    The violation table has at most three rows per declared column, so
    collecting it is bounded by the schema, not the data.
    """
    rows = [r.asDict() for r in violations.collect()]
    if rows:
        raise SchemaViolation(rows)
