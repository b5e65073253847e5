"""Report jobs over the loaded tables: chain, transfers, governance, accounts, quality.

Each job reads only the tables it needs (lazily, so column pruning and
filters reach the Parquet scans) and returns one DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger import schemas
from stakeledger.operators import accounts as A
from stakeledger.operators import chain as CH
from stakeledger.operators import explorer as EX
from stakeledger.operators import governance as G
from stakeledger.operators import ledger as L
from stakeledger.operators import quality as Q
from stakeledger.operators import rewards as RW
from stakeledger.operators import transfers as TR
from stakeledger.operators.views import operations_view as _operations_view
from stakeledger.session import fresh_dir, prepare
from stakeledger.sources.tables import kind_frames, read_kind, read_table

TOP_K = 1000
# Smallest amount, in micro-units, that makes a transfer a whale transfer (1,000 units).
WHALE_THRESHOLD = 1_000_000_000
# From when on the money of a robbed account is followed.
TRACED_SINCE = dt.datetime(2018, 8, 15, tzinfo=dt.timezone.utc)
# Endorsement slots per block in the protocol period the tables cover.
SLOTS_PER_BLOCK = 32

# Tables whose repeats the duplicate report counts.
REPORTED_TABLES = ["blocks", "balance_updates", "migrations"] + [
    schemas.kind_table(k) for k in schemas.DEFAULT_KINDS
]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def _kinds(spark: SparkSession, root: str, kinds: list[str]) -> dict[str, DataFrame]:
    prepare(spark)
    return kind_frames(spark, root, kinds)


# Chain ----------------------------------------------------------------------

def top_block_bakers(spark: SparkSession, root: str) -> DataFrame:
    """The 1,000 bakers with the most blocks."""
    return CH.top_block_bakers(_t(spark, root, "blocks"), TOP_K)


def block_range_for_date(spark: SparkSession, root: str) -> DataFrame:
    """First and last level and block count of every UTC day."""
    return CH.block_range_for_date(_t(spark, root, "blocks"))


def block_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Seconds between each block and its parent."""
    return CH.block_intervals(_t(spark, root, "blocks"))


def chain_continuity_check(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose parent is missing or whose predecessor hash does not match."""
    return CH.chain_continuity_check(_t(spark, root, "blocks"))


def cycle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle: levels, blocks, bakers and fees credited to bakers."""
    return CH.cycle_summary(_t(spark, root, "blocks"), _t(spark, root, "balance_updates"))


def daily_chain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: blocks, bakers, declared operations, transfer volume and fees."""
    return CH.daily_chain_summary(_t(spark, root, "blocks"), read_kind(spark, root, "transaction"))


# Transfers ------------------------------------------------------------------

def biggest_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The 1,000 largest applied transfers with all their columns."""
    return TR.biggest_transactions(_t(spark, root, "transaction_operations"), TOP_K)


def transfer_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: applied transfer counts, totals and maxima, top-level and internal."""
    return TR.transfer_volume_daily(_t(spark, root, "transaction_operations"))


def gas_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and status: top-level transaction contents, gas, storage and fees."""
    return TR.gas_usage_daily(_t(spark, root, "transaction_operations"))


def whale_transfers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and sender: applied transfers of at least the whale threshold."""
    return TR.whale_transfers_daily(_t(spark, root, "transaction_operations"), WHALE_THRESHOLD)


def sender_receiver_flows(spark: SparkSession, root: str) -> DataFrame:
    """Applied value flow per (source, destination) pair."""
    return TR.sender_receiver_flows(_t(spark, root, "transaction_operations"))


def contract_call_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per contract and entry point: calls, outcomes, amounts, callers."""
    return TR.contract_call_stats(_t(spark, root, "transaction_operations"))


def internal_call_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per top-level contract call: internal operations and the value they moved."""
    return TR.internal_call_fanout(_t(spark, root, "transaction_operations"))


def baker_payout_batches(spark: SparkSession, root: str) -> DataFrame:
    """Operations in which a baker sends five or more top-level transfers."""
    return TR.baker_payout_batches(_t(spark, root, "transaction_operations"), _t(spark, root, "blocks"))


def approx_active_addresses_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active addresses per UTC day."""
    return TR.approx_active_addresses_daily(_t(spark, root, "transaction_operations"))


def approx_amount_quantiles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of applied amounts per UTC day."""
    return TR.approx_amount_quantiles_daily(_t(spark, root, "transaction_operations"))


def approx_heavy_senders(spark: SparkSession, root: str) -> DataFrame:
    """Senders of at least 1% of all applied transfers."""
    return TR.approx_heavy_senders(_t(spark, root, "transaction_operations"))


def approx_distinct_callers_per_contract(spark: SparkSession, root: str) -> DataFrame:
    """Calls and estimated distinct callers per contract."""
    return TR.approx_distinct_callers_per_contract(_t(spark, root, "transaction_operations"))


# Governance and baking ------------------------------------------------------

def current_delegations(spark: SparkSession, root: str) -> DataFrame:
    """Each account's delegate after its latest applied delegation."""
    return G.current_delegations(_t(spark, root, "delegation_operations"))


def delegation_changes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and delegate: delegators gained and lost."""
    return G.delegation_changes_daily(_t(spark, root, "delegation_operations"))


def staking_balance_by_delegate(spark: SparkSession, root: str) -> DataFrame:
    """Per delegate: own balance plus balances currently delegated to it."""
    ledger = L.ledger_entries(_t(spark, root, "balance_updates"), _t(spark, root, "migrations"))
    balances = L.balance_by_address(ledger)
    return G.staking_balance_by_delegate(balances, _t(spark, root, "delegation_operations"))


def ballot_tally(spark: SparkSession, root: str) -> DataFrame:
    """Per period and proposal: yay, nay and pass voters."""
    return G.ballot_tally(_t(spark, root, "ballot_operations"))


def proposal_upvotes(spark: SparkSession, root: str) -> DataFrame:
    """Per period and proposal: distinct upvoters and the first level."""
    return G.proposal_upvotes(_t(spark, root, "proposals_operations"))


def voting_participation(spark: SparkSession, root: str) -> DataFrame:
    """Per voting period with ballots: bakers of the period and how many voted."""
    return G.voting_participation(_t(spark, root, "blocks"), _t(spark, root, "ballot_operations"))


def endorsement_slot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per block: endorsers and endorsed and missed slots of its predecessor."""
    return G.endorsement_slot_coverage(
        _t(spark, root, "blocks"), _t(spark, root, "endorsement_operations"), SLOTS_PER_BLOCK
    )


def endorsement_share_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle and delegate: endorsements, slots and slot share."""
    return G.endorsement_share_by_cycle(_t(spark, root, "blocks"), _t(spark, root, "endorsement_operations"))


def baker_income_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle and delegate: rewards, fees and deposits credited to its freezer."""
    return G.baker_income_by_cycle(_t(spark, root, "blocks"), _t(spark, root, "balance_updates"))


def delegator_reward_shares(spark: SparkSession, root: str) -> DataFrame:
    """What each baker owes its delegators per cycle."""
    names = ["blocks", "balance_updates", "migrations", "delegation_operations"]
    return RW.delegator_reward_shares(*[_t(spark, root, name) for name in names])


def token_movements(spark: SparkSession, root: str) -> DataFrame:
    """Tokens each contract moved to each recipient."""
    return TR.token_movements(_t(spark, root, "transaction_operations"))


# Accounts -------------------------------------------------------------------

_NAMING_KINDS = ["activate_account", "reveal", "delegation", "origination", "transaction"]


def account_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First block in which an operation names each address."""
    return A.account_first_seen(_kinds(spark, root, _NAMING_KINDS))


def new_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: addresses named for the first time, and how many are contracts."""
    return A.new_accounts_daily(_kinds(spark, root, _NAMING_KINDS))


def originated_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Every contract created by an applied origination."""
    return A.originated_contracts(_t(spark, root, "origination_operations"))


def status_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, manager kind and status: top-level contents."""
    return A.status_counts_daily(_kinds(spark, root, schemas.MANAGER_KINDS))


def operation_counts_by_kind_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and kind: top-level and internal operation rows."""
    return A.operation_counts_by_kind_daily(_kinds(spark, root, schemas.DEFAULT_KINDS))


def unrevealed_spenders(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose first applied manager operation precedes their first applied reveal."""
    return A.unrevealed_spenders(_kinds(spark, root, schemas.MANAGER_KINDS))


def address_operation_index(spark: SparkSession, root: str) -> DataFrame:
    """Every operation that names an address, and in which role, stored in order of address."""
    index = EX.address_operations(_kinds(spark, root, schemas.DEFAULT_KINDS))
    path = fresh_dir(spark, "address-index")
    EX.write_address_index(index, path)
    return spark.read.parquet(path)


def contract_code_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Contracts that run the same program, and how much it is used."""
    return EX.contract_code_reuse(_t(spark, root, "origination_operations"), _t(spark, root, "transaction_operations"))


def trace_funds(spark: SparkSession, root: str, account: str | None = None, since: dt.datetime = TRACED_SINCE) -> DataFrame:
    """Where the money of an account could have gone; by default, the sender of the largest transfer."""
    transactions = _t(spark, root, "transaction_operations")
    if account is None:
        largest = EX.value_transfers(transactions).orderBy(F.desc("amount"), "at").select("source").first()
        account = largest["source"] if largest else ""
    return EX.trace_funds(transactions, account, since)


def operations_view(spark: SparkSession, root: str) -> DataFrame:
    """The envelope of every operation table, stacked with its kind, as the view ``operations``."""
    frames = _kinds(spark, root, schemas.DEFAULT_KINDS)
    _operations_view(frames).createOrReplaceTempView("operations")
    return spark.table("operations")


# Quality --------------------------------------------------------------------

def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded table: rows, distinct rows and exact repeats."""
    prepare(spark)
    return Q.duplicate_rows_report({t: read_table(spark, root, t) for t in REPORTED_TABLES})


def operation_position_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Operations with conflicting hashes or gaps in their positions."""
    return Q.operation_position_consistency(_kinds(spark, root, schemas.DEFAULT_KINDS))


def fee_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Manager contents whose fee differs from the recorded fee debit."""
    return Q.fee_reconciliation(_kinds(spark, root, schemas.MANAGER_KINDS), _t(spark, root, "balance_updates"))


def transfer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Applied transfers whose result updates do not move their amount."""
    return Q.transfer_reconciliation(_t(spark, root, "transaction_operations"), _t(spark, root, "balance_updates"))


def deduplicate_operations(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the transaction table with one row per position key; conflicting keys to quarantine.

    Both the cleaned table and the quarantine are written; the cleaned rows
    are returned as read back from their files.
    """
    cleaned, quarantine = Q.deduplicate_operations(_t(spark, root, "transaction_operations"))
    out = fresh_dir(spark, "dedup")
    cleaned.write.mode("overwrite").parquet(f"{out}/transaction_operations")
    quarantine.write.mode("overwrite").parquet(f"{out}/transaction_operations_quarantine")
    return spark.read.parquet(f"{out}/transaction_operations").select(
        *schemas.POSITION_KEY, "operation_hash", "source", "amount", "status"
    )
