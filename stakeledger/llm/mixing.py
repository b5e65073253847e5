"""Interleave the sources of a corpus by their target weights for as long as all of them last.

Each source gets a share of the slots in a repeating period.  Its blocks have a
release slot and a deadline that follow from that share, and each slot takes the
released block with the earliest deadline.  Until a source is used up, each is less
than one block away from its share in any prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeledger.llm.ranks import rank_within


def source_parts(docs: DataFrame, weights: dict[str, float] | None, power: float, precision: int) -> DataFrame:
    """``source`` and ``parts``: how many slots of a period each source gets, at least one."""
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(given[F.col("source")].cast("double"), F.lit(0.0))
    else:
        weight = F.pow("n", F.lit(power))
    weighted = counts.select("source", weight.alias("weight"))
    total = weighted.select(F.sum("weight")).scalar()
    share = F.coalesce(F.try_divide("weight", total), F.lit(0.0))
    return weighted.select("source", F.greatest(F.lit(1), F.round(share * precision)).cast("int").alias("parts"))


def earliest_deadline_first(parts: Column) -> Column:
    """For each slot of a period, the index of the source whose block takes it.

    With ``parts[i]`` of ``period`` slots, block ``b`` of source ``i`` is released
    at ``b * period / parts[i]``, rounded down, and due at
    ``(b + 1) * period / parts[i]``, rounded up.
    """
    period = F.aggregate(parts, F.lit(0), lambda a, p: a + p)

    def choice(slot: Column, done: Column) -> Column:
        def candidate(p: Column, i: Column) -> Column:
            block = F.element_at(done, i + 1)
            due = F.ceil((block + 1) * period / p)
            return F.when(F.floor(block * period / p) <= slot, F.struct(due.alias("due"), i.alias("source")))

        return F.array_min(F.transform(parts, candidate))["source"]

    start = F.struct(F.transform(parts, lambda p: F.lit(0)).alias("done"), F.array().cast("array<int>").alias("chosen"))

    def fill(state: Column, slot: Column) -> Column:
        one = F.transform(F.array(choice(slot, state["done"])), lambda s: F.struct(
            F.transform(state["done"], lambda d, i: d + F.when(i == s, 1).otherwise(0)).alias("done"),
            F.concat(state["chosen"], F.array(s)).alias("chosen"),
        ))
        return one[0]

    return F.aggregate(F.sequence(F.lit(0), period - 1), start, fill, lambda state: state["chosen"])


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, precision: int = 1000
) -> DataFrame:
    """All documents in mixed order, with their slot in ``mix_slot``.

    ``weights`` gives target weights by source; sources it lacks get the least
    share, one slot in a period.  Without it a source weighs its number of
    documents to the given ``power``, so small sources come up more often than
    their size says.  Weights are rounded to one part in ``precision``.

    A block is one document.  No row is dropped or repeated: when a source is
    used up its slots stay empty, and the others keep their order and their
    weights relative to each other.  Within a source the order is a fixed
    shuffle.  Documents without a source form a source of their own; repeated
    rows take slots of their own; an empty table stays empty.

    The period's slots are one small row per source, so they are joined by
    broadcast; a source of any size is numbered in parts.
    """
    parts = source_parts(docs, weights, power, precision)
    one = parts.agg(F.sort_array(F.collect_list(F.struct("source", "parts"))).alias("all")).where(F.size("all") > 0)
    chosen = one.select("all", earliest_deadline_first(F.col("all.parts")).alias("chosen"))
    turns = chosen.select("chosen", F.posexplode("all").alias("index", "of")).select(
        F.struct(F.col("of.source").alias("source")).alias("of_source"),
        F.size("chosen").alias("period"),
        F.filter(F.transform("chosen", lambda s, slot: F.when(s == F.col("index"), slot)), lambda x: x.isNotNull()).alias("turns"),
    )
    shuffled = docs.select(F.struct(*[c for c in docs.columns if c != "mix_slot"]).alias("doc"), "source", F.xxhash64("doc_id").alias("draw"), "doc_id")
    ranked = rank_within(shuffled, ["source"], ["draw", "doc_id"], "rank").withColumn("of_source", F.struct("source"))
    each = F.size("turns")
    slot = F.floor(F.col("rank") / each) * F.col("period") + F.element_at("turns", (F.col("rank") % each + 1).cast("int"))
    placed = ranked.join(F.broadcast(turns), "of_source").select("doc.*", slot.alias("mix_slot"))
    return placed.orderBy("mix_slot")
