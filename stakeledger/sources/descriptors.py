"""Table descriptors: field lists with types, modes, descriptions and nested records.

A descriptor is a list of fields ``{"name", "type", "mode", "description",
"fields"}`` as kept next to a table definition.  ``type`` is one of INTEGER,
STRING, TIMESTAMP, BOOLEAN, DATE, FLOAT or RECORD (with ``fields``); ``mode``
is NULLABLE (the default), REQUIRED or REPEATED.  Descriptions are kept as
column comments in the field metadata.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

from stakeledger.sources.strict import Field

# Scalar descriptor types and their Spark types.
SCALAR_TYPES = {
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
    "BOOL": T.BooleanType(),
    "DATE": T.DateType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
}


def field_type(field: dict, strict: bool = True) -> T.DataType:
    typ = str(field.get("type", "")).upper()
    if not typ:
        raise ValueError(f"field {field.get('name')!r} has no type")
    if typ in ("RECORD", "STRUCT"):
        base: T.DataType = struct_from_descriptor(field.get("fields", []), strict)
    elif typ in SCALAR_TYPES:
        base = SCALAR_TYPES[typ]
    else:
        raise ValueError(f"field {field.get('name')!r} has unsupported type {typ}")
    if str(field.get("mode", "NULLABLE")).upper() == "REPEATED":
        return T.ArrayType(base)
    return base


def struct_from_descriptor(fields: list[dict], strict: bool = True) -> T.StructType:
    """A StructType from descriptor fields, recursively; REQUIRED fields are non-nullable if ``strict``."""
    out = []
    for f in fields:
        meta = {"comment": f["description"]} if f.get("description") else {}
        nullable = not strict or str(f.get("mode", "NULLABLE")).upper() != "REQUIRED"
        out.append(T.StructField(f["name"], field_type(f, strict), nullable, meta))
    return T.StructType(out)


def required_fields(fields: list[dict]) -> list[str]:
    return [f["name"] for f in fields if str(f.get("mode", "NULLABLE")).upper() == "REQUIRED"]


def load_descriptor(text: str) -> list[dict]:
    """Parse a descriptor from its JSON text."""
    return json.loads(text)


def declared_fields(fields: list[dict]) -> tuple[Field, ...]:
    """The descriptor's fields as the strict reader takes them."""
    out = []
    for field in fields:
        mode, typ = str(field.get("mode", "NULLABLE")).upper(), field_type({**field, "mode": "NULLABLE"})
        inner = declared_fields(field["fields"]) if isinstance(typ, T.StructType) else ()
        out.append(Field(field["name"], typ.simpleString(), mode == "REQUIRED", mode == "REPEATED", inner))
    return tuple(out)
