"""Shards of nearly equal size that keep alike documents together.

Documents are points in a space of metadata: source, language, length and text.
The space is split again and again at the weighted median of its widest
dimension until no leaf holds more than its target of bytes; the leaves then
fill the shards, largest first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeledger.llm.ranks import rank_within
from stakeledger.session import shared_root

#: The steps of each dimension.  They bound the table on which the tree grows, whatever the corpus holds.
DIMENSIONS = {"source": 256, "lang": 64, "length": 128, "text": 4096}


def coordinates() -> dict[str, Column]:
    def dealt(name: str, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(DIMENSIONS[name])).cast("int")

    return {
        "source": dealt("source", "source"),
        "lang": dealt("lang", "lang"),
        "length": F.least(F.lit(DIMENSIONS["length"] - 1), F.floor(4 * F.log2("size"))).cast("int"),
        "text": dealt("text", "digest", "part"),
    }


def split_leaves(cells: DataFrame, target: float) -> DataFrame:
    """Give each cell the ``leaf`` it ends up in.

    One round splits every leaf above the target in two, at the weighted median
    of the dimension in which it is widest.  A leaf of one cell cannot be split.
    """
    cells = cells.withColumn("leaf", F.lit(1).cast("long"))
    while True:
        leaves = cells.groupBy("leaf").agg(
            F.sum("bytes").alias("bytes"),
            *[F.min(d).alias(f"{d}_low") for d in DIMENSIONS],
            *[F.max(d).alias(f"{d}_high") for d in DIMENSIONS],
            *[F.expr(f"percentile({d}, 0.5, bytes)").alias(f"{d}_middle") for d in DIMENSIONS],
        )
        widest = F.greatest(*[
            F.struct(
                ((F.col(f"{d}_high") - F.col(f"{d}_low")) / F.lit(steps)).alias("width"),
                F.lit(d).alias("dimension"),
                F.least(F.floor(f"{d}_middle"), F.col(f"{d}_high") - 1).alias("cut"),
            )
            for d, steps in DIMENSIONS.items()
        ])
        cuts = leaves.where(F.col("bytes") > target).select("leaf", widest.alias("widest")).where("widest.width > 0")
        cuts = cuts.select("leaf", "widest.dimension", "widest.cut").checkpoint()
        if cuts.isEmpty():
            return cells
        value = F.coalesce(*[F.when(F.col("dimension") == d, F.col(d)) for d in DIMENSIONS])
        side = F.when(value > F.col("cut"), 1).otherwise(0)
        leaf = F.when(F.col("dimension").isNull(), F.col("leaf")).otherwise(2 * F.col("leaf") + side)
        cells = cells.join(cuts, "leaf", "left").select(*DIMENSIONS, "bytes", leaf.alias("leaf")).checkpoint()


def fill_shards(leaves: DataFrame, shards: int) -> DataFrame:
    """Give each leaf, largest first, to the shard with the fewest bytes so far."""
    empty = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.lit(0).cast("long").alias("bytes"), s.alias("shard")))
    start = F.struct(empty.alias("loads"), F.array().cast("array<int>").alias("chosen"))

    def give(state: Column, leaf: Column) -> Column:
        return F.transform(F.array(F.array_min(state["loads"])), lambda least: F.struct(
            F.transform(state["loads"], lambda s: F.struct(
                (s["bytes"] + F.when(s["shard"] == least["shard"], leaf["bytes"]).otherwise(0)).alias("bytes"),
                s["shard"].alias("shard"),
            )).alias("loads"),
            F.concat(state["chosen"], F.array(least["shard"])).alias("chosen"),
        ))[0]

    one = leaves.agg(F.sort_array(F.collect_list(F.struct("bytes", "leaf")), asc=False).alias("all"))
    given = one.select("all", F.aggregate("all", start, give, lambda state: state["chosen"]).alias("chosen"))
    return given.select(F.explode(F.arrays_zip(F.col("all.leaf").alias("leaf"), F.col("chosen").alias("shard"))).alias("x")).select("x.*")


def shard_documents(docs: DataFrame, shards: int = 16, leaves_per_shard: int = 32) -> DataFrame:
    """Put every document into one of ``shards`` shards with nearly equal bytes.

    A document counts its UTF-8 bytes plus one; a null text has none.  Returns
    ``doc_id``, ``size``, ``text_crc32`` (0 for a null text), ``law`` (``bytes``:
    sizes are nearly equal), ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``, which this law leaves null.  Equal texts share a shard unless
    together they outweigh one; then their copies spread.  Null metadata is a value
    like any other.  Repeated rows take slots of their own; an empty table gives no
    rows.
    """
    spark = docs.sparkSession
    shared_root(spark)
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("digest"),
        "source",
        "lang",
    ).checkpoint()
    total = facts.agg(F.sum("size")).first()[0] or 0
    copies = facts.groupBy("digest").agg(F.sum("size").alias("bytes"))
    # Fewer than ``shards`` texts can each have more than one shard's part of the bytes.
    heavy = [r["digest"] for r in copies.where(F.col("bytes") * shards > total).collect()]
    spread = F.when(F.col("digest").isin(heavy), F.pmod(F.xxhash64("doc_id"), F.lit(DIMENSIONS["text"]))).otherwise(0)
    facts = facts.withColumn("part", spread)
    groups = facts.groupBy("digest", "part").agg(
        F.sum("size").alias("bytes"), F.min("source").alias("source"), F.min("lang").alias("lang"), F.max("size").alias("size")
    )
    points = groups.select("digest", "part", "bytes", *[c.alias(d) for d, c in coordinates().items()]).checkpoint()
    cells = points.groupBy(*DIMENSIONS).agg(F.sum("bytes").alias("bytes")).checkpoint()
    leaves = split_leaves(cells, total / (shards * leaves_per_shard))
    given = fill_shards(leaves.groupBy("leaf").agg(F.sum("bytes").alias("bytes")), shards)
    places = leaves.join(given, "leaf").select(*DIMENSIONS, "shard")
    of_text = points.join(places, list(DIMENSIONS)).select("digest", "part", "shard")
    sharded = facts.join(of_text, ["digest", "part"]).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard").checkpoint()
    slotted = rank_within(sharded, ["shard"], ["doc_id", "text_crc32"], "slot")
    return slotted.withColumn("grown_shard", F.lit(None).cast("int"))
