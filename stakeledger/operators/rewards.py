"""What bakers owe their delegators, and what accusations cost them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeledger.functions.columns import is_applied, is_effective, ledger_address
from stakeledger.operators.dedup import UPDATE_KEY, distinct_copies
from stakeledger.operators.flatten import contents
from stakeledger.schemas import POSITION_KEY

DENUNCIATIONS = ["double_baking_evidence", "double_endorsement_evidence", "double_preendorsement_evidence"]


def denunciation_penalties(raw: DataFrame) -> DataFrame:
    """Per accusation and delegate: frozen funds lost and earned by it.

    ``raw`` has one row per level.  Accusations without freezer updates have no row.
    """
    accusations = contents(raw).where(F.col("c.kind").isin(DENUNCIATIONS))
    updates = accusations.select(
        *[F.col(c).cast("bigint").alias(c) for c in POSITION_KEY[:-1]],
        F.col("c.kind").alias("evidence_kind"),
        F.get_json_object("c.payload", "$.denounced_1_level").try_cast("bigint").alias("denounced_level"),
        F.explode("c.metadata_updates").alias("u"),
    ).where(F.col("u.kind") == "freezer")
    change = F.coalesce("u.change", F.lit(0))
    return updates.groupBy(
        *POSITION_KEY[:-1], F.col("u.delegate").alias("delegate"), "evidence_kind", "denounced_level"
    ).agg(F.sum(F.greatest(-change, F.lit(0))).alias("lost"), F.sum(F.greatest(change, F.lit(0))).alias("earned"))


def _lasting(df: DataFrame, key: str, cycles: Column) -> DataFrame:
    """Repeat each row for every cycle from its ``since`` to before the next row of its ``key``."""
    following = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    last = F.coalesce(following, cycles) - 1
    return df.withColumn("last", last).where("since <= last").withColumn("turn", F.explode(F.sequence("since", "last"))).drop("since", "last")


def delegator_reward_shares(
    blocks: DataFrame, updates: DataFrame, migrations: DataFrame, delegations: DataFrame
) -> DataFrame:
    """Per cycle, baker and delegator: the delegator's share of the baker's rewards, rounded down.

    Shares follow the balances and delegations below the cycle's first level.
    Cycles are numbered in the order they start.  Each ledger entry and delegation
    is first summed up per account and the first cycle that sees it, so the
    windows hold at most one row per account and cycle.  The list of cycle starts,
    a few hundred a year, is the only thing the driver reads and every task gets.
    """
    cycles = blocks.where(F.col("cycle").isNotNull()).groupBy("cycle").agg(F.min("level").alias("start"))
    order = cycles.orderBy("start").collect()
    count = F.lit(len(order))
    starts = F.lit([row["start"] for row in order]).cast("array<bigint>")
    names = F.lit([row["cycle"] for row in order]).cast("array<bigint>")
    since = F.size(F.filter(starts, lambda start: start <= F.col("level"))).alias("since")

    position = F.struct(*POSITION_KEY)
    chosen = delegations.where(is_applied() & F.col("source").isNotNull()).select("source", "delegate", position.alias("at"), since)
    chosen = chosen.groupBy("source", "since").agg(F.max_by("delegate", "at").alias("delegate"))
    delegated = _lasting(chosen, "source", count).where("delegate is not null and delegate <> source")

    moved = distinct_copies(updates.where(is_effective()), UPDATE_KEY)
    entries = moved.select("level", ledger_address().alias("address"), F.col("change").alias("value")).unionByName(
        migrations.where(F.col("level").isNotNull()).select("level", "address", F.col("balance_change").alias("value"))
    )
    involved = chosen.select(F.explode(F.array("source", "delegate")).alias("address")).distinct()
    sums = entries.select("address", "value", since).groupBy("address", "since").agg(F.sum("value").alias("value"))
    running = F.sum("value").over(Window.partitionBy("address").orderBy("since"))
    balances = _lasting(sums.join(involved, "address", "left_semi").withColumn("balance", running).drop("value"), "address", count)
    balances = balances.where("balance > 0")

    of_cycle = blocks.where(F.col("cycle").isNotNull()).select("level", "cycle").distinct()
    rewarded = moved.where("kind = 'freezer' and category = 'rewards' and delegate is not null")
    rewards = (
        rewarded.groupBy("level", "delegate").agg(F.sum("change").alias("change"))
        .join(of_cycle, "level").groupBy("cycle", "delegate").agg(F.sum("change").alias("rewards"))
        .where("rewards > 0")
        .withColumn("turn", F.array_position(names, F.col("cycle")).cast("int") - 1)
    )

    shares = delegated.join(balances.withColumnRenamed("address", "source"), ["source", "turn"])
    others = shares.groupBy("turn", "delegate").agg(F.sum("balance").alias("delegated"))
    own = balances.select("turn", F.col("address").alias("delegate"), F.col("balance").alias("own"))
    bakers = rewards.join(others, ["turn", "delegate"]).join(own, ["turn", "delegate"], "left").select(
        "turn", "delegate", "cycle", "rewards", (F.col("delegated") + F.coalesce("own", F.lit(0))).alias("stake")
    )
    reward = F.expr("(cast(rewards as decimal(19, 0)) * cast(balance as decimal(19, 0))) div cast(stake as decimal(19, 0))")
    return shares.join(bakers, ["turn", "delegate"]).select(
        "cycle", "delegate", F.col("source").alias("delegator"), "balance", "stake", "rewards", reward.alias("reward")
    )
