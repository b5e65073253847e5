"""Connected components of a graph of any shape, in few rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeledger.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every vertex that has an edge.

    ``edges`` has two columns, the ends of undirected edges; loops and repeats
    do no harm, and edges with a null end are left out.  In each round vertices
    draw lots, and each merges into the one with the least lot within two steps.
    Long paths and large stars both shrink to a fraction of their size, so the
    rounds grow with the logarithm of the graph.  They end when no edge is left.
    """
    shared_root(edges.sparkSession)
    one, other = edges.columns
    pairs = edges.select(F.col(one).alias("u"), F.col(other).alias("v")).where("u <> v")
    links = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()
    merges: list[DataFrame] = []
    while not links.isEmpty():

        def lot(vertex: str, seed: int = len(merges)) -> Column:
            return F.struct(F.xxhash64(F.col(vertex), F.lit(seed)).alias("lot"), F.col(vertex).alias("id"))

        near = links.groupBy("u").agg(F.min(lot("v")).alias("least")).select("u", F.least("least", lot("u")).alias("least"))
        further = links.join(near.select(F.col("u").alias("v"), "least"), "v").groupBy("u").agg(F.min("least").alias("least"))
        into = further.select("u", F.col("least.id").alias("into")).checkpoint()
        merges.append(into)
        ends = links.join(into, "u").select("v", F.col("into").alias("a"))
        ends = ends.join(into.select(F.col("u").alias("v"), F.col("into").alias("b")), "v")
        links = ends.where("a <> b").select(F.col("a").alias("u"), F.col("b").alias("v")).distinct().checkpoint()
    if not merges:
        return links.select(F.col("u").alias("id"), F.col("u").alias("component"))
    roots = merges.pop()
    while merges:
        later = roots.select(F.col("u").alias("into"), F.col("into").alias("root"))
        roots = merges.pop().join(later, "into", "left").select("u", F.coalesce("root", "into").alias("into"))
    smallest = roots.groupBy("into").agg(F.min("u").alias("component"))
    return roots.join(smallest, "into").select(F.col("u").alias("id"), "component")
