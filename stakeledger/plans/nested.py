"""Strict loading of JSON lines whose records hold other records, against a descriptor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.plans.load import remove_own_dir
from stakeledger.sources.descriptors import declared_fields, struct_from_descriptor
from stakeledger.sources.strict import FAULTS, SchemaViolation, parse_records, violation_counts


def load_nested_records(spark: SparkSession, path: str, descriptor: list[dict], table_path: str) -> DataFrame:
    """Load JSON-line files against a table descriptor and replace the table; returns it.

    As strict as the flat loads, at every depth: a missing REQUIRED value, a badly
    typed one or a malformed line raises :class:`SchemaViolation` and leaves the
    previous table.  Quoted integers convert, unknown fields are dropped, a REPEATED
    field without values is an empty list.  Field descriptions become column comments,
    also inside records.  Lines of over 16 MB count as malformed.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    work = f"{table_path.rstrip('/')}_staging-{uuid.uuid4().hex[:8]}"
    parse_records(lines, declared_fields(descriptor)).write.parquet(work)
    try:
        staged = spark.read.parquet(work)
        violations = [r.asDict() for r in violation_counts(staged, table_path.rstrip("/").rsplit("/", 1)[-1]).collect()]
        if violations:
            raise SchemaViolation(violations)
        described = struct_from_descriptor(descriptor, strict=False)
        staged.drop(FAULTS).to(described).write.mode("overwrite").parquet(table_path)
    finally:
        remove_own_dir(spark, work)
    return spark.read.parquet(table_path)
