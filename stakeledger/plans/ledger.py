"""Ledger jobs: balances, daily changes and funded-account counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeledger.operators import coins as CO
from stakeledger.operators import ledger as L
from stakeledger.session import prepare
from stakeledger.sources.tables import read_table

# Calendar of the daily series: the chain's first day and the first day that
# is not reported (entries on or after it are ignored).
SERIES_START = "2018-06-30"
SERIES_AS_OF = "2018-10-01"
# Instant of the point-in-time balance report.
BALANCE_AT = "2018-08-15 00:00:00"
TOP_K = 1000


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return L.ledger_entries(read_table(spark, root, "balance_updates"), read_table(spark, root, "migrations"))


def ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every effective update and migration as a signed entry."""
    return _ledger(spark, root)


def balance_by_address(spark: SparkSession, root: str) -> DataFrame:
    """Every address group's balance and entry count."""
    return L.balance_by_address(_ledger(spark, root))


def largest_balances(spark: SparkSession, root: str) -> DataFrame:
    """The 1,000 richest address groups."""
    return L.largest_balances(_ledger(spark, root), TOP_K)


def balance_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Balances at a fixed instant."""
    return L.balance_as_of(_ledger(spark, root), BALANCE_AT)


def daily_net_change(spark: SparkSession, root: str) -> DataFrame:
    """Net change per address and active UTC day."""
    return L.daily_net_change(_ledger(spark, root))


def running_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day balance per active day, with the next active day."""
    return L.running_daily_balance(_ledger(spark, root), SERIES_AS_OF)


def daily_balances_dense(spark: SparkSession, root: str) -> DataFrame:
    """Every address's balance on every day from its first entry."""
    return L.daily_balances_dense(_ledger(spark, root), SERIES_START, SERIES_AS_OF)


def funded_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, address groups with a positive end-of-day balance, newest first."""
    return L.funded_accounts_daily(spark, _ledger(spark, root), SERIES_START, SERIES_AS_OF)


def balance_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Address groups per order of magnitude of their balance."""
    return L.balance_distribution(_ledger(spark, root))


def supply_daily(spark: SparkSession, root: str) -> DataFrame:
    """Coins in existence at the end of every UTC day, and the day's issuance."""
    prepare(spark)
    return L.supply_daily(read_table(spark, root, "balance_updates"), read_table(spark, root, "migrations"))


def overdrawn_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses whose balance falls below zero, and whether repeated rows are to blame."""
    prepare(spark)
    return CO.overdrawn_addresses(read_table(spark, root, "balance_updates"), read_table(spark, root, "migrations"))


def spent_coin_age(spark: SparkSession, root: str) -> DataFrame:
    """Coins spent per UTC day by the day on which their owners had received them."""
    prepare(spark)
    return CO.spent_coin_age(read_table(spark, root, "balance_updates"), read_table(spark, root, "migrations"))
