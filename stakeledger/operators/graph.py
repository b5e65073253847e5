"""Graph jobs over the transfer graph and the contract-creation tree.

All of them are iterative DataFrame jobs: each round is a join and an
aggregation over edge and vertex frames, partitioned by vertex.  Rounds cut
their lineage with ``checkpoint()`` into the cluster's checkpoint folder, so
a lost executor recomputes at most one round and plans never grow with the
number of rounds.  Convergence tests are one-value aggregates, the only
values that reach the driver.

Hot vertices (an exchange sends a fifth of all transfers) have many edges;
edges are aggregated to one row per vertex pair first, and the edge-side
joins rely on adaptive skew-join splitting of large partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.functions.columns import is_applied
from stakeledger.operators.components import connected_components
from stakeledger.operators.dedup import distinct_copies
from stakeledger.session import fresh_dir, shared_root


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_root(spark)


def transfer_edges(transactions: DataFrame) -> DataFrame:
    """Directed weighted edges ``(src, dst, w)``: applied transfers per pair, repeats counted."""
    applied = transactions.where(is_applied())
    return (
        applied.where(F.col("source").isNotNull() & F.col("destination").isNotNull())
        .groupBy(F.col("source").alias("src"), F.col("destination").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def transfer_nodes(transactions: DataFrame) -> DataFrame:
    """Addresses that appear as a non-NULL source or destination of an applied transfer."""
    applied = transactions.where(is_applied())
    ends = applied.select(F.explode(F.array("source", "destination")).alias("address"))
    return ends.where(F.col("address").isNotNull()).distinct()


def pagerank(
    spark: SparkSession,
    transactions: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    rounds_per_pass: int = 10,
) -> DataFrame:
    """PageRank of the weighted transfer graph, ranks summing to 1.

    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + dangling/N)`` where
    ``dangling`` is the rank mass of vertices without out-edges.

    With uniform teleportation and dangling mass spread uniformly, the
    ranks are the normalised solution of the sparse linear system
    ``x = d * M x + 1/N`` (``M`` the weighted transition matrix without any
    dangling correction), so each round needs no global value: it is one join
    of the edge probabilities with ``x`` and one aggregation by destination,
    unioned with the constant term of every vertex.  ``x`` appears once per
    round, so ``rounds_per_pass`` rounds are planned together and then cut
    with ``checkpoint()``.  After a pass of ``k`` rounds the distance to the
    fixed point is at most ``q/(1-q) * |x_new - x_old|`` with ``q = d**k``;
    iteration stops when that bound is below ``tol``.  The result is ``x``
    divided by its sum.
    """
    _ensure_checkpoint_dir(spark)
    edges = transfer_edges(transactions)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    probs = (
        edges.join(out_w, "src")
        .select("src", F.col("dst").alias("address"), (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    vertices = transfer_nodes(transactions).checkpoint()
    n = vertices.count()
    if n == 0:
        return vertices.select("address", F.lit(0.0).alias("rank"))
    base = vertices.select("address", F.lit(1.0 / n).alias("x"))
    x = base
    q = damping**rounds_per_pass
    while True:
        nxt = x
        for _ in range(rounds_per_pass):
            contrib = probs.join(nxt.select(F.col("address").alias("src"), "x"), "src").select(
                "address", (F.col("p") * F.col("x")).alias("x")
            )
            nxt = base.unionByName(contrib).groupBy("address").agg(F.sum("x").alias("x"))
        nxt = nxt.checkpoint()
        delta = (
            nxt.join(x.select("address", F.col("x").alias("old")), "address")
            .select(F.sum(F.abs(F.col("x") - F.col("old"))))
            .first()[0]
        )
        x = nxt
        if q / (1.0 - q) * delta < tol:
            break
    total = x.select(F.sum("x")).scalar()
    return x.select("address", (F.col("x") / total).alias("rank"))


def transfer_components(transactions: DataFrame) -> DataFrame:
    """Clusters of addresses linked by applied transfers in either direction.

    ``component`` is the smallest address of the cluster and ``size`` its number
    of addresses.  Transfers with a NULL end link nothing.
    """
    edges = transfer_edges(transactions).select("src", "dst").checkpoint()
    linked = connected_components(edges)
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = nodes.join(linked, "id", "left").select(F.col("id").alias("address"), F.coalesce("component", "id").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("address", "component", "size")


def top_sender(transactions: DataFrame) -> DataFrame:
    """One row: the non-NULL source with the most applied transfers (ties: smallest address)."""
    applied = transactions.where(is_applied() & F.col("source").isNotNull())
    counts = applied.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("source").asc()).limit(1).select(F.col("source").alias("address"))


def hops_from_top_sender(spark: SparkSession, transactions: DataFrame) -> DataFrame:
    """Breadth-first hop distance from the busiest sender along directed transfer edges.

    Each hop appends the addresses it reaches to a table in the shared folder,
    until there are no more.
    """
    _ensure_checkpoint_dir(spark)
    edges = transfer_edges(transactions).select("src", "dst").checkpoint()
    path = fresh_dir(spark, "hops")
    frontier, hop = top_sender(transactions).checkpoint(), 0
    frontier.select("address", F.lit(hop).cast("bigint").alias("hops")).write.parquet(path)
    while not frontier.isEmpty():
        hop += 1
        seen = spark.read.parquet(path)
        ends = frontier.join(edges, frontier["address"] == edges["src"]).select(F.col("dst").alias("address")).distinct()
        frontier = ends.join(seen, "address", "left_anti").checkpoint()
        frontier.select("address", F.lit(hop).cast("bigint").alias("hops")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def creator_links(originations: DataFrame) -> DataFrame:
    """``(contract, creator)`` from applied originations, identical repeats once.

    A contract created more than once keeps its lowest-position creation.
    """
    rows = distinct_copies(originations.where(F.col("status") == "applied"))
    made = rows.select(
        F.explode("originated_contracts").alias("contract"),
        "source",
        F.struct("level", "operation_group_index", "operation_index", "content_index", "internal_operation_index").alias("pos"),
    )
    return made.groupBy("contract").agg(F.min_by("source", "pos").alias("creator"))


def contract_root_creator(spark: SparkSession, originations: DataFrame) -> DataFrame:
    """For each originated contract, the first creator on its chain that was not originated here.

    Pointer jumping: every round replaces each row's current ancestor by that
    ancestor's own current ancestor and adds the depths, so a chain of length
    ``L`` resolves in about ``log2(L)`` rounds.  No chain is longer than the number
    of contracts; what is still open by then goes in a circle and has a NULL
    root and depth.
    """
    _ensure_checkpoint_dir(spark)
    links = creator_links(originations).checkpoint()
    known = links.select(F.col("contract").alias("creator")).distinct()
    above = known.withColumn("open", F.lit(True))
    chains = links.join(above, "creator", "left").select(
        "contract", F.col("creator").alias("root"), F.lit(1).cast("bigint").alias("depth"), F.coalesce("open", F.lit(False)).alias("open")
    ).checkpoint()
    for _ in range(links.count().bit_length()):
        if chains.where("open").isEmpty():
            break
        further = chains.select(
            F.col("contract").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("open").alias("still")
        )
        chains = chains.join(further, "root", "left").select(
            "contract",
            F.when(F.col("open"), F.col("next")).otherwise(F.col("root")).alias("root"),
            (F.col("depth") + F.when(F.col("open"), F.col("more")).otherwise(0)).alias("depth"),
            (F.col("open") & F.coalesce("still", F.lit(False))).alias("open"),
        ).checkpoint()
    return chains.select(
        "contract", F.when(~F.col("open"), F.col("root")).alias("root"), F.when(~F.col("open"), F.col("depth")).alias("depth")
    )
