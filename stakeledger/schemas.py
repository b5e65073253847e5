"""Declared schemas of every loaded table.

Each table is declared once as an ordered list of ``(column, type, required)``.
Types are Spark SQL type strings.  The declarations drive the strict loader,
the exporters and the typed readers; nothing infers a schema from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

Column = tuple[str, str, bool]

# The ten columns every operation table starts with.
ENVELOPE: list[Column] = [
    ("level", "bigint", True),
    ("timestamp", "timestamp", True),
    ("block_hash", "string", True),
    ("branch", "string", False),
    ("signature", "string", False),
    ("operation_hash", "string", True),
    ("operation_group_index", "bigint", True),
    ("operation_index", "bigint", True),
    ("content_index", "bigint", True),
    ("internal_operation_index", "bigint", False),
]

ENVELOPE_COLUMNS = [name for name, _, _ in ENVELOPE]

# Position key of an operation row; the last part is NULL for top-level rows.
POSITION_KEY = [
    "level",
    "operation_group_index",
    "operation_index",
    "content_index",
    "internal_operation_index",
]

BLOCKS: list[Column] = [
    ("level", "bigint", True),
    ("proto", "bigint", True),
    ("predecessor", "string", True),
    ("timestamp", "timestamp", True),
    ("validation_pass", "bigint", True),
    ("operations_hash", "string", True),
    ("fitness", "array<string>", False),
    ("context", "string", True),
    ("protocol", "string", True),
    ("chain_id", "string", True),
    ("block_hash", "string", True),
    ("nonce_hash", "string", False),
    ("consumed_gas", "bigint", False),
    ("baker", "string", False),
    ("voting_period_kind", "string", False),
    ("cycle", "bigint", False),
    ("cycle_position", "bigint", False),
    ("voting_period", "bigint", False),
    ("voting_period_position", "bigint", False),
    ("expected_commitment", "boolean", False),
    ("number_of_operation_groups", "bigint", True),
    ("number_of_operations", "bigint", True),
]

BALANCE_UPDATES: list[Column] = [
    ("level", "bigint", True),
    ("timestamp", "timestamp", True),
    ("block_hash", "string", True),
    ("type", "string", True),
    ("operation_hash", "string", False),
    ("operation_group_index", "bigint", False),
    ("operation_index", "bigint", False),
    ("content_index", "bigint", False),
    ("internal_operation_index", "bigint", False),
    ("balance_update_index", "bigint", False),
    ("status", "string", False),
    ("kind", "string", True),
    ("contract", "string", False),
    ("delegate", "string", False),
    ("change", "bigint", True),
    ("category", "string", False),
]

MIGRATIONS: list[Column] = [
    ("level", "bigint", False),
    ("timestamp", "timestamp", False),
    ("block_hash", "string", False),
    ("kind", "string", False),
    ("address", "string", False),
    ("balance_change", "bigint", False),
]


def _opt(*cols: tuple[str, str]) -> list[Column]:
    return [(name, typ, False) for name, typ in cols]


def _denounced_header(side: int) -> list[tuple[str, str]]:
    p = f"denounced_{side}_"
    return [
        (p + "level", "bigint"),
        (p + "proto", "bigint"),
        (p + "predecessor", "string"),
        (p + "timestamp", "timestamp"),
        (p + "validation_pass", "bigint"),
        (p + "operations_hash", "string"),
        (p + "fitness", "array<string>"),
        (p + "context", "string"),
        (p + "priority", "bigint"),
        (p + "proof_of_work_nonce", "string"),
        (p + "signature", "string"),
    ]


def _denounced_endorsement(side: int) -> list[tuple[str, str]]:
    p = f"denounced_{side}_"
    return [(p + "branch", "string"), (p + "signature", "string"), (p + "level", "bigint")]


# Columns after the envelope, per operation kind.  The kind name is the table
# name without the "_operations" suffix.
KIND_COLUMNS: dict[str, list[Column]] = {
    "activate_account": _opt(("public_key_hash", "string"), ("secret", "string")),
    "ballot": _opt(
        ("period", "bigint"), ("source", "string"), ("proposal", "string"), ("ballot", "string")
    ),
    "delegation": _opt(
        ("source", "string"),
        ("delegate", "string"),
        ("fee", "bigint"),
        ("counter", "bigint"),
        ("gas_limit", "bigint"),
        ("storage_limit", "bigint"),
        ("status", "string"),
    ),
    "double_baking_evidence": _opt(*_denounced_header(1), *_denounced_header(2)),
    "double_endorsement_evidence": _opt(*_denounced_endorsement(1), *_denounced_endorsement(2)),
    "double_preendorsement_evidence": _opt(
        *_denounced_endorsement(1), *_denounced_endorsement(2)
    ),
    "endorsement": _opt(
        ("delegate", "string"), ("public_key", "string"), ("slots", "array<bigint>")
    ),
    "endorsement_with_slot": _opt(
        ("delegate", "string"),
        ("endorsement_branch", "string"),
        ("endorsement_signature", "string"),
        ("operations_kind", "string"),
        ("operations_level", "bigint"),
        ("slot", "bigint"),
        ("slots", "array<bigint>"),
    ),
    "increase_paid_storage": _opt(
        ("source", "string"),
        ("fee", "bigint"),
        ("limit", "bigint"),
        ("counter", "bigint"),
        ("gas_limit", "bigint"),
        ("storage_limit", "bigint"),
        ("status", "string"),
        ("consumed_milligas", "bigint"),
    ),
    "origination": _opt(
        ("source", "string"),
        ("delegate", "string"),
        ("manager_public_key", "string"),
        ("fee", "bigint"),
        ("counter", "bigint"),
        ("gas_limit", "bigint"),
        ("storage_limit", "bigint"),
        ("status", "string"),
        ("balance", "bigint"),
        ("script", "string"),
        ("originated_contracts", "array<string>"),
    ),
    "preendorsement": _opt(
        ("delegate", "string"), ("public_key", "string"), ("slots", "array<bigint>")
    ),
    "proposals": _opt(("source", "string"), ("proposals", "array<string>"), ("period", "bigint")),
    "register_global_constant": _opt(
        ("source", "string"),
        ("destination", "string"),
        ("fee", "bigint"),
        ("amount", "bigint"),
        ("counter", "bigint"),
        ("gas_limit", "bigint"),
        ("storage_limit", "bigint"),
        ("status", "string"),
        ("consumed_gas", "bigint"),
        ("storage_size", "bigint"),
        ("value", "string"),
    ),
    "reveal": _opt(
        ("source", "string"),
        ("public_key", "string"),
        ("fee", "bigint"),
        ("counter", "bigint"),
        ("gas_limit", "bigint"),
        ("storage_limit", "bigint"),
        ("status", "string"),
    ),
    "seed_nonce_revelation": _opt(("nonce", "string")),
    "set_deposits_limit": _opt(
        ("source", "string"),
        ("fee", "bigint"),
        ("limit", "bigint"),
        ("counter", "bigint"),
        ("gas_limit", "bigint"),
        ("storage_limit", "bigint"),
        ("status", "string"),
        ("consumed_gas", "bigint"),
    ),
    "transaction": _opt(
        ("source", "string"),
        ("destination", "string"),
        ("fee", "bigint"),
        ("amount", "bigint"),
        ("counter", "bigint"),
        ("gas_limit", "bigint"),
        ("storage_limit", "bigint"),
        ("status", "string"),
        ("consumed_gas", "bigint"),
        ("storage_size", "bigint"),
        ("parameters", "string"),
    ),
    # Declared upstream with only its solution; the envelope is added so the
    # table can be partitioned by day and stacked into the operations view.
    "vdf_revelation": _opt(("solution", "string")),
}

ALL_KINDS: list[str] = sorted(KIND_COLUMNS)

# The operation kinds a daily export delivers by default.
DEFAULT_KINDS: list[str] = [
    "activate_account",
    "ballot",
    "delegation",
    "endorsement",
    "origination",
    "proposals",
    "reveal",
    "transaction",
]

# Kinds whose contents pay a fee from a source account.
MANAGER_KINDS: list[str] = ["delegation", "origination", "reveal", "transaction"]


def kind_table(kind: str) -> str:
    return f"{kind}_operations"


def table_kind(table: str) -> str:
    return table[: -len("_operations")] if table.endswith("_operations") else table


def columns_of(table: str) -> list[Column]:
    """Declared columns of a table, by table name."""
    if table == "blocks":
        return BLOCKS
    if table == "balance_updates":
        return BALANCE_UPDATES
    if table == "migrations":
        return MIGRATIONS
    kind = table_kind(table)
    if kind in KIND_COLUMNS:
        return ENVELOPE + KIND_COLUMNS[kind]
    raise KeyError(f"unknown table {table!r}")


def names_of(table: str) -> list[str]:
    return [name for name, _, _ in columns_of(table)]


def required_of(table: str) -> list[str]:
    return [name for name, _, req in columns_of(table) if req]


def struct_of(table: str) -> T.StructType:
    """Declared schema as a StructType; required columns are non-nullable."""
    return _struct(columns_of(table))


_SCALARS = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
}


def spark_type(typ: str) -> T.DataType:
    """Spark type of a declared type string (a scalar or an array of one)."""
    if typ.startswith("array<"):
        return T.ArrayType(spark_type(typ[len("array<") : -1]))
    return _SCALARS[typ]


def _struct(cols: list[Column]) -> T.StructType:
    return T.StructType([T.StructField(name, spark_type(typ), not req) for name, typ, req in cols])


def ddl_of(table: str) -> str:
    """Declared schema as a DDL string, with quoted names."""
    return ", ".join(f"`{name}` {typ}" for name, typ, _ in columns_of(table))


def ddl_of_columns(cols: list[Column]) -> str:
    return ", ".join(f"`{name}` {typ}" for name, typ, _ in cols)


# Tables a daily export writes, besides one table per kind.
DAY_TABLES = ["blocks", "balance_updates"]

# Nested shape of a raw block as the node delivers it.
UPDATE_DDL = "struct<kind:string,contract:string,delegate:string,category:string,change:bigint>"
INTERNAL_DDL = (
    "struct<kind:string,status:string,payload:string,"
    f"balance_updates:array<{UPDATE_DDL}>>"
)
CONTENT_DDL = (
    "struct<kind:string,status:string,payload:string,"
    f"metadata_updates:array<{UPDATE_DDL}>,result_updates:array<{UPDATE_DDL}>,"
    f"internal_results:array<{INTERNAL_DDL}>>"
)
OPERATION_DDL = f"struct<hash:string,branch:string,signature:string,contents:array<{CONTENT_DDL}>>"

# Header columns of a raw block: the blocks columns without the two counts.
HEADER_COLUMNS = [name for name, _, _ in BLOCKS][:-2]
