"""Pack documents into training sequences as a cutting-stock problem.

Sequences are the stock, documents the pieces to cut from it.  A linear program over
the histogram of lengths says how many sequences to fill by which pattern of lengths.
Patterns are not listed beforehand: with the prices of the current solution, a knapsack
finds the one that is worth most.  Documents then take the places of the rounded
patterns by their rank among those of their length, so the plan has the size of the
histogram and not of the corpus.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stakeledger.llm.merging import byte_characters
from stakeledger.llm.ranks import rank_within
from stakeledger.session import shared_root

#: How byte-level vocabularies of this kind split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens by which lengths are told apart in the plan; the most that a document wastes is one less.
GRAIN = 8
#: Cutting a document costs as much as this share of a sequence left empty.
CUT_COST = 0.03
PIECES = "doc_id long, start long, length long, doc_tokens long, crcs array<long>"
PLAN = "of_size int, first long, beyond long, sequence long, each long"
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


@functools.lru_cache(maxsize=2)
def byte_encoder(vocabulary: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE vocabulary file, given as its text."""
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def halvings(length: int) -> list[int]:
    """The powers of two that add up to a length, largest first."""
    return [1 << bit for bit in reversed(range(length.bit_length())) if length >> bit & 1]


def document_pieces(docs: DataFrame, vocabulary: str, room: int, end_id: int) -> DataFrame:
    """Pieces of ``room`` tokens and the shorter rest of each document with its end id.

    ``crcs`` has the checksum of the piece and then of the parts that it may be cut into.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                for start in range(0, len(ids), room):
                    piece = ids[start : start + room]
                    parts = np.split(piece, np.cumsum(halvings(len(piece)))[:-1])
                    crcs = [zlib.crc32(part.tobytes()) for part in [piece, *parts]]
                    rows.append((doc_id, start, len(piece), len(ids), crcs))
            kinds = [*[pa.int64()] * 4, pa.list_(pa.int64())]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "crcs"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """How many pieces of each size fill ``room`` at the highest total price (an unbounded knapsack)."""
    worth, last = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        worth[space] = worth[space - 1]
        fitting = np.searchsorted(sizes, space, "right")
        if fitting:
            offers = worth[space - sizes[:fitting]] + prices[:fitting]
            if offers.max() > worth[space]:
                last[space] = offers.argmax()
                worth[space] = offers[last[space]]
    pattern = np.zeros(len(sizes), np.int64)
    while room > 0:
        pattern[last[room]] += last[room] >= 0
        room -= sizes[last[room]] if last[room] >= 0 else 1
    return pattern


def solve_patterns(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[float, np.ndarray]]:
    """How often to use which pattern, by the simplex method with columns generated on the way.

    At the start every piece is cut up, which takes only the space that it fills and
    ``CUT_COST``.  A pattern replaces that where its pieces are worth more than the one
    sequence it takes.  What stays cut up is not returned.
    """
    patterns: list[np.ndarray | None] = [None] * len(sizes)
    # A little more of each size, never alike, so that patterns don't tie and the search can't go in circles.
    inverse, used = np.eye(len(sizes)), counts + 1e-4 * np.random.default_rng(0).random(len(sizes))
    prices = sizes / room + CUT_COST
    while len(sizes):
        pattern = best_pattern(prices, sizes, room)
        gain = prices @ pattern - 1
        if gain < 1e-3:
            break
        change = inverse @ pattern
        ratios = np.divide(used, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        leaving = ratios.argmin()
        used = np.maximum(used - ratios[leaving] * change, 0)
        used[leaving] = ratios[leaving]
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        prices = prices - gain * row
        patterns[leaving] = pattern
    return [(times, p) for times, p in zip(used, patterns) if p is not None]


def plan_patterns(histogram: dict[int, int], room: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Whole numbers of each pattern, as places for ranked pieces, and how many sequences they take.

    Each row ``(size, first, beyond, sequence, each)`` sends the pieces of that size
    ranked ``first`` to ``beyond - 1`` to sequences from ``sequence`` on, ``each`` of
    them to one.  Pieces beyond all rows have no place in a pattern.
    """
    sizes = np.array(sorted(histogram))
    left = np.array([histogram[size] for size in sizes])
    solution = solve_patterns(sizes, left, room)
    taken = [0] * len(solution)
    for i, (times, pattern) in enumerate(solution):
        needed = pattern > 0
        taken[i] = min(int(times + 1e-6), int((left[needed] // pattern[needed]).min()))
        left = left - taken[i] * pattern
    for i in sorted(range(len(solution)), key=lambda i: taken[i] - solution[i][0]):  # the largest fractions first
        if solution[i][0] > taken[i] and (solution[i][1] <= left).all():
            taken[i] += 1
            left = left - solution[i][1]
    plan, sequence, rank = [], 0, np.zeros(len(sizes), np.int64)
    for times, (_, pattern) in zip(taken, solution):
        for i in np.flatnonzero(pattern) if times else ():
            beyond = rank[i] + times * pattern[i]
            plan.append((int(sizes[i]), int(rank[i]), int(beyond), sequence, int(pattern[i])))
            rank[i] = beyond
        sequence += times
    return plan, sequence


def cut_up(pieces: DataFrame, room: int, sequence: int) -> DataFrame:
    """Cut pieces into powers of two and line the parts up, largest first, from ``sequence`` on.

    In that order no part crosses the end of a sequence.  What is left at the end fills
    sequences whose lengths are powers of two, so nothing is padded.
    """
    powers = F.array(*[F.lit(1 << bit).cast("long") for bit in reversed(range(room.bit_length()))])
    split = F.filter(powers, lambda power: F.col("length").bitwiseAND(power) > 0)
    cut = pieces.select("*", F.posexplode(split).alias("part", "power")).select(
        "doc_id",
        (F.col("start") + F.col("length") - F.col("length") % (2 * F.col("power"))).alias("start"),
        F.col("power").alias("length"),
        F.element_at("crcs", F.col("part") + 2).alias("ids_crc32"),
        "doc_tokens",
    ).checkpoint()
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    before, total = {}, 0
    for size in sorted(counts, reverse=True):
        before[size] = total
        total += size * counts[size]
    full = total // room
    ends = full * room + np.cumsum([0, *halvings(total % room)])[1:-1]
    base = F.lit(0)
    for size, start in before.items():
        base = F.when(F.col("length") == size, F.lit(start)).otherwise(base)
    place = F.col("rank") * F.col("length") + base
    number = F.floor(place / room) + sum(((place >= int(end)).cast("long") for end in ends), F.lit(0))
    return rank_within(cut, ["length"], ["doc_id", "start", "ids_crc32"], "rank").select(
        *cut.columns, (number + sequence).alias("sequence_id")
    )


def cut_stock(docs: DataFrame, vocabulary: str, room: int = 1024, end_id: int = 0) -> DataFrame:
    """Place every document in sequences of at most ``room`` tokens with little padding.

    ``room`` is a power of two.  A sequence shorter than it is padded unless its length
    is a power of two itself.  Documents longer than a sequence fill whole ones first;
    the rests, and shorter documents, stay whole where a pattern has a place for them and
    are cut into powers of two otherwise.  Returns one row per piece: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of its
    little-endian 32-bit ids), ``doc_tokens`` (with the end id), ``sequence_id`` and
    ``offset`` (its gapless place there).

    A null or empty text is the end id alone.  Repeated rows are packed like any others;
    an empty table gives no rows; other columns of ``docs`` are ignored.  The plan's size
    depends on ``room`` alone, so it is joined by broadcast.
    """
    spark = docs.sparkSession
    shared_root(spark)
    size = F.ceil(F.col("length") / GRAIN).cast("int")
    pieces = document_pieces(docs, vocabulary, room, end_id).withColumn("size", size).checkpoint()
    histogram = {r["size"]: r["n"] for r in pieces.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows, sequences = plan_patterns(histogram, room // GRAIN)
    plan = F.broadcast(spark.createDataFrame(rows, PLAN))
    here = (F.col("size") == F.col("of_size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("beyond"))
    placed = rank_within(pieces, ["size"], ["doc_id", "start", "crcs"], "rank").join(plan, here, "left").checkpoint()
    number = (F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))).alias("sequence_id")
    whole = placed.where("sequence is not null").select("doc_id", "start", "length", F.col("crcs")[0].alias("ids_crc32"), "doc_tokens", number)
    packed = whole.unionByName(cut_up(placed.where("sequence is null"), room, sequences))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return packed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select(*COLUMNS)
