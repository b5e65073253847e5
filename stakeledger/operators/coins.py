"""How coins rest and run out: overdrawn addresses and the age of spent coins.

Entries are summed per address and block before any window, so a window holds
at most one row per block, however many entries an address has in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.functions.columns import is_effective, ledger_address, utc_date
from stakeledger.operators.dedup import UPDATE_KEY, distinct_copies
from stakeledger.operators.ledger import ledger_entries


def overdrawn_addresses(updates: DataFrame, migrations: DataFrame) -> DataFrame:
    """Addresses whose balance is below zero after some block; no rows mean that the ledger is sound.

    Repeated rows all count.  ``caused_by_repeats`` tells whether the balance stays at
    zero or above once identical balance updates count once.  Entries without
    address or level are left out.
    """
    moved = updates.where(is_effective())
    nothing = F.lit(0).cast("bigint")

    def entries(rows: DataFrame, address, value, counted, once) -> DataFrame:
        pick = lambda counts: F.coalesce(value, nothing) if counts else nothing
        return rows.select(address.alias("address"), "level", pick(counted).alias("value"), pick(once).alias("once"))

    ledger = (
        entries(moved, ledger_address(), F.col("change"), True, False)
        .unionByName(entries(distinct_copies(moved, UPDATE_KEY), ledger_address(), F.col("change"), False, True))
        .unionByName(entries(migrations, F.col("address"), F.col("balance_change"), True, True))
    )
    changes = ledger.where("address is not null and level is not null").groupBy("address", "level").agg(
        F.sum("value").alias("value"), F.sum("once").alias("once")
    )
    so_far = Window.partitionBy("address").orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = changes.select("address", "level", F.sum("value").over(so_far).alias("balance"), F.sum("once").over(so_far).alias("once"))
    return balances.groupBy("address").agg(
        F.min(F.when(F.col("balance") < 0, F.col("level"))).alias("first_level"),
        F.min("balance").alias("lowest_balance"),
        (F.min("once") >= 0).alias("caused_by_repeats"),
    ).where(F.col("lowest_balance") < 0)


def spent_coin_age(updates: DataFrame, migrations: DataFrame) -> DataFrame:
    """For the coins spent on each UTC day, the days on which their owners had received them.

    Owners spend their oldest coins first.  Number the coins that an address
    receives, and those that it spends, in order of time: coin ``n`` spent is coin ``n``
    received.  Where it was received later, or never, the address had spent more than
    it held, and ``received_date`` is NULL.  Entries of one moment count as their sum.
    Identical balance updates count once; entries without address or timestamp are left out.
    """
    ledger = ledger_entries(distinct_copies(updates.where(is_effective()), UPDATE_KEY), migrations)
    net = ledger.where("address is not null and timestamp is not null").groupBy("address", "timestamp").agg(
        F.sum("value").alias("value")
    ).where("value <> 0")
    received = F.col("value") > 0
    so_far = Window.partitionBy("address", received).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = net.select(
        "address",
        F.sum(F.abs("value")).over(so_far).alias("coin"),
        F.when(received, F.col("timestamp")).alias("received"),
        F.when(~received, F.col("timestamp")).alias("spent"),
    )
    # The last coins of all receipts and spends cut an address's coins into runs with one fate each.
    runs = marks.groupBy("address", "coin").agg(F.max("received").alias("received"), F.max("spent").alias("spent"))
    downwards = Window.partitionBy("address").orderBy(F.col("coin").desc())
    from_here = downwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fates = runs.select(
        (F.col("coin") - F.lead("coin", 1, 0).over(downwards)).alias("coins"),
        F.last("received", ignorenulls=True).over(from_here).alias("received"),
        F.last("spent", ignorenulls=True).over(from_here).alias("spent"),
    ).where("spent is not null")
    held = F.when(F.col("received") < F.col("spent"), utc_date("received"))
    return fates.groupBy(utc_date("spent").alias("spent_date"), held.alias("received_date")).agg(
        F.sum("coins").cast("bigint").alias("amount")
    )
