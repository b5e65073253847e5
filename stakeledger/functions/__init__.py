"""Column expressions shared by many jobs."""

from stakeledger.functions.columns import (
    assert_condition,
    calendar,
    is_applied,
    is_effective,
    key_equal,
    ledger_address,
    length_or_zero,
    utc_date,
)

__all__ = [
    "assert_condition",
    "calendar",
    "is_applied",
    "is_effective",
    "key_equal",
    "ledger_address",
    "length_or_zero",
    "utc_date",
]
