"""Exact nearest neighbours by inner product, with a uniform threshold in three phases.

Each vector is cut into slices, and a score is the sum of the slices' partial
scores.  First every slice offers its best partial scores for each query; their
sums give a cutoff that the true top scores cannot fall below.  A vector that
reaches the cutoff must reach an equal share of it in at least one slice, so
only such entries are collected, and only their whole scores are worked out.

Queries and candidates meet in blocks: every pair of a block of queries and a
block of candidates is one row of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stakeledger.session import shared_root

SCALE = 1024
SLICES = 4
EXACT = 2.0**53


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of one length gathered into rows of about ``rows`` vectors: ``size``, ``block``, ``ids``, ``parts``."""
    n = vectors.count()
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-n // rows)))).cast("int")
    gathered = vectors.groupBy(F.size("parts").alias("size"), block.alias("block")).agg(
        F.collect_list(F.struct("vec_id", "parts")).alias("all")
    )
    return gathered.select("size", "block", F.col("all.vec_id").alias("ids"), F.flatten("all.parts").alias("parts"))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and whole-numbered ``parts`` of the vectors that take part, one row per ``vec_id``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("parts")).groupBy("vec_id").agg(F.min("parts").alias("parts"))


def matrix(batch: pa.RecordBatch, name: str, row: int, size: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False).reshape(-1, size)


def slice_scores(queries: np.ndarray, found: np.ndarray) -> list[np.ndarray]:
    """Partial scores of every query and candidate, one matrix per slice."""
    cuts = np.array_split(np.arange(queries.shape[1]), min(SLICES, queries.shape[1]))
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(found).max(initial=0)) * queries.shape[1]
    if most < EXACT:  # floating point is exact here, and much faster
        queries, found = queries.astype(np.float64), found.astype(np.float64)
    return [queries[:, c] @ found[:, c].T for c in cuts]


def search_top(vectors: DataFrame, every: int = 100, k: int = 10, block_rows: int = 4096) -> DataFrame:
    """The ``k`` highest integer inner products of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components count as ``floor(1024 * x)``.  Queries are the vectors whose
    ``vec_id`` is divisible by ``every``; candidates are all others of the same
    length.  Equal scores go to the smaller ``vec_id``.  Vectors that are null,
    empty or hold a null or non-finite component take no part, nor do rows without
    ``vec_id``; of rows that share one, the least vector counts.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    known = usable(vectors).checkpoint()
    candidates = blocks(known, block_rows).checkpoint()
    asked = blocks(known.where(F.col("vec_id") % every == 0), block_rows // 8).select(
        "size", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("parts").alias("query_parts")
    )
    pairs = asked.join(candidates, "size").repartition("size", "query_block", "block").checkpoint()

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phase one: per query and slice, the least and the best partial scores of a block."""
        for batch in batches:
            for row, size in enumerate(batch.column("size").to_pylist()):
                query_ids, ids = (batch.column(c)[row].values.to_numpy() for c in ("query_ids", "ids"))
                scores = slice_scores(matrix(batch, "query_parts", row, size), matrix(batch, "parts", row, size))
                for part, score in enumerate(scores):
                    own = query_ids[:, None] == ids[None, :]
                    least = score.min(axis=1)
                    open_scores = np.where(own, -np.iinfo(np.int64).max, score.astype(np.int64))
                    best = np.argpartition(-open_scores, min(k, len(ids)) - 1, axis=1)[:, :k]
                    n = best.shape[1]
                    yield pa.RecordBatch.from_pydict({
                        "query_id": np.repeat(query_ids, n),
                        "part": np.full(n * len(query_ids), part, np.int32),
                        "least": np.repeat(least.astype(np.int64), n),
                        "vec_id": ids[best].ravel(),
                        "partial": np.take_along_axis(open_scores, best, 1).ravel(),
                    })

    offers = pairs.mapInArrow(offer, "query_id long, part int, least long, vec_id long, partial long")
    offers = offers.where(F.col("vec_id") != F.col("query_id")).checkpoint()
    floors = offers.groupBy("query_id", "part").agg(F.min("least").alias("least"))
    # Partial scores count from the least one of their slice, so that a missing one adds at least 0.
    sums = offers.drop("least").join(floors, ["query_id", "part"]).groupBy("query_id", "vec_id").agg(
        F.sum(F.col("partial") - F.col("least")).alias("sum")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("sum").desc()))
    kth = sums.withColumn("place", place).where(F.col("place") == k).select("query_id", F.col("sum").alias("cutoff"))
    limits = floors.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("part", "least"))).alias("floors")).join(
        kth, "query_id", "left"
    ).select("query_id", F.col("floors.least").alias("floors"), F.coalesce("cutoff", F.lit(0)).alias("cutoff"))
    of_block = pairs.select("size", "query_block", F.explode("query_ids").alias("query_id")).distinct()
    per_block = of_block.join(limits, "query_id").groupBy("size", "query_block").agg(
        F.map_from_entries(F.collect_list(F.struct("query_id", F.struct("floors", "cutoff")))).alias("limits")
    )
    return resolve(pairs.join(per_block, ["size", "query_block"]), k)


def resolve(pairs: DataFrame, k: int) -> DataFrame:
    """Phases two and three: collect entries above the uniform threshold and score them whole."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, size in enumerate(batch.column("size").to_pylist()):
                query_ids, ids = (batch.column(c)[row].values.to_numpy() for c in ("query_ids", "ids"))
                limits = dict(batch.column("limits")[row].as_py())
                scores = slice_scores(matrix(batch, "query_parts", row, size), matrix(batch, "parts", row, size))
                for q, query_id in enumerate(query_ids.tolist()):
                    if query_id not in limits:
                        continue
                    floors, cutoff = limits[query_id]["floors"], limits[query_id]["cutoff"]
                    share = cutoff / len(scores)
                    enough = np.zeros(len(ids), bool)
                    for s, least in zip(scores, floors):
                        enough |= s[q] - least >= share
                    at = np.flatnonzero(enough & (ids != query_id))
                    whole = np.sum([s[q][at] for s in scores], axis=0).astype(np.int64)
                    best = np.lexsort((ids[at], -whole))[:k]
                    yield pa.RecordBatch.from_pydict(
                        {"query_id": np.full(len(best), query_id), "vec_id": ids[at][best], "score": whole[best]}
                    )

    found = pairs.mapInArrow(score, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
