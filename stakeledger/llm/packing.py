"""Pack documents into training sequences, planned on the histogram of their lengths.

Best-fit-decreasing needs only how many pieces there are of each length.  The
plan therefore has the size of the histogram, not of the corpus: it is made on
the driver, and each piece then finds its place by its rank among the pieces of
its length.

Where an order must last, the same plan holds, and like sequences are spread evenly
over that order: each then takes the pieces that are nearest to its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeledger.llm.merging import merger_for
from stakeledger.llm.ranks import rank_in_order, rank_within
from stakeledger.session import shared_root

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "of_length long, first long, beyond long, sequence long, each long, at long, alike long, phase double"


def token_pieces(docs: DataFrame, vocabulary: str, room: int, end_id: int, order: str | None = None) -> DataFrame:
    """The token ids of each document and its end id, cut into pieces of at most ``room``.

    With ``order`` the pieces also have that column of their document, as ``place``.
    """
    kept = {"doc_id": "long", **({"place": "long"} if order else {})}
    schema = PIECES + (", place long" if order else "")
    names = [c.split()[0] for c in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_for(vocabulary)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []

            def close(index: int, parts: list[np.ndarray], rows=rows) -> None:
                whole = np.concatenate([*parts, np.array([end_id])]).astype("<u4")
                for k, start in enumerate(range(0, len(whole), room)):
                    piece = whole[start : start + room]
                    rows.append((index, k, start, len(piece), zlib.crc32(piece.tobytes())))

            current, parts = 0, []
            for index, ids, counts in merger.encode(batch.column(1).to_pylist()):
                for i, part in zip(index, np.split(ids, np.cumsum(counts)[:-1])):
                    if i != current:
                        close(current, parts)
                        current, parts = i, []
                    parts.append(part)
            if parts:
                close(current, parts)
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            of, *cuts = [pa.array(c, t) for c, t in zip(columns, kinds)]
            given = [batch.column(name).take(of) for name in kept]
            yield pa.RecordBatch.from_arrays([given[0], *cuts, *given[1:]], names)

    columns = [F.col(c).cast(kind).alias(name) for c, (name, kind) in zip(["doc_id", order], kept.items())]
    return docs.select(columns[0], "text", *columns[1:]).mapInArrow(cut, schema)


def plan_sequences(histogram: dict[int, int], room: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing over counts.

    Sequences that are filled alike are handled as one group.  Each result row
    ``(length, first, beyond, sequence, each, at)`` gives the pieces of that
    length ranked ``first`` to ``beyond - 1`` their places: ``each`` of them to a
    sequence, from number ``sequence`` on, the first one at offset ``at``.
    """
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: (first sequence, how many)
    free: list[int] = []  # sorted sizes of free room that groups have
    plan, next_sequence = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            fits = next((f for f in free if f >= length), None)
            if fits is None:
                per = room // length
                fits, members = room, (next_sequence, -(-left // per))
                next_sequence += members[1]
            else:
                members = groups[fits].pop()
                if not groups[fits]:
                    free.remove(fits)
            first, count = members
            per = fits // length
            full = min(count, left // per)
            rest = left - full * per if full < count else 0
            kept = [(first, full, per)] if full else []
            if rest:
                kept.append((first + full, 1, rest))
            for start, n, each in kept:
                plan.append((length, rank, rank + n * each, start, each, room - fits))
                rank, left = rank + n * each, left - n * each
                push(groups, free, fits - each * length, (start, n))
            used = sum(n for _, n, _ in kept)
            if used < count:
                push(groups, free, fits, (first + used, count - used))
    return plan


def split_alike(plan: list[tuple[int, int, int, int, int, int]]) -> list[tuple]:
    """The same plan in rows for sequences that are alike in all their lengths.

    Each row also has how many sequences those are and a phase from 0 to 1.  Phases
    follow the golden ratio, so that groups of few sequences do not all fall together.
    """
    ends = {row: row[3] + (row[2] - row[1]) // row[4] for row in plan}
    bounds = sorted({row[3] for row in plan} | set(ends.values()))
    phases = {a: (i * (5**0.5 - 1) / 2 + 0.5) % 1 for i, a in enumerate(bounds)}
    rows = []
    for row, end in ends.items():
        length, first, _, sequence, each, at = row
        within = bounds[bisect_left(bounds, sequence) : bisect_left(bounds, end) + 1]
        for a, b in pairwise(within):
            rows.append((length, first + (a - sequence) * each, first + (b - sequence) * each, a, each, at, b - a, phases[a]))
    return rows


def push(groups: dict[int, list[tuple[int, int]]], free: list[int], room: int, members: tuple[int, int]) -> None:
    """Note a group of sequences by the room it has left; full ones are done."""
    if room:
        if not groups[room]:
            free.append(room)
            free.sort()
        groups[room].append(members)


def follow_order(placed: DataFrame) -> DataFrame:
    """Deal the places in the sequences anew, so that sequences follow the order of ``place``.

    Each length's places, by the even spread of their sequences, are given to its pieces
    in order.  Sequences are then numbered by their earliest piece, from 0 on without gaps.
    """
    slots = rank_in_order(placed.select("length", "spread", "sequence_id", "offset"), ["length"], ["spread", "sequence_id", "offset"], "rank")
    dealt = placed.drop("spread", "sequence_id", "offset").join(slots.drop("spread"), ["length", "rank"])
    earliest = dealt.groupBy("sequence_id").agg(F.min("place").alias("place"))
    numbers = rank_in_order(earliest, [], ["place", "sequence_id"], "number").select("sequence_id", "number")
    return dealt.join(numbers, "sequence_id").withColumn("sequence_id", F.col("number"))


def pack_documents(docs: DataFrame, vocabulary: str, room: int = 2048, end_id: int = 0, order: str | None = None) -> DataFrame:
    """Place every document in a sequence of at most ``room`` tokens.

    Only documents longer than a sequence are cut.  Returns one row per piece:
    ``doc_id``, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id``
    and ``offset`` (its gapless place there).  A null or empty text is one piece
    that holds the end id; repeated rows are packed like any others; an empty
    table gives no rows.  Other columns of ``docs`` are ignored.

    ``order`` names a column of whole numbers that the sequences follow: they are as
    few as without it, hold pieces as near each other in that order as the plan allows,
    and are numbered by their earliest piece.

    The plan has one row for each length and group of like sequences.  Its size
    depends on ``room`` alone, so it is joined by broadcast.
    """
    spark = docs.sparkSession
    shared_root(spark)
    pieces = token_pieces(docs, vocabulary, room, end_id, order).checkpoint()
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = F.broadcast(spark.createDataFrame(split_alike(plan_sequences(histogram, room)), PLAN))
    by = ["doc_id", "piece", "ids_crc32"]
    ranked = rank_in_order(pieces, ["length"], ["place", *by], "rank") if order else rank_within(pieces, ["length"], by, "rank")
    slot = F.col("rank") - F.col("first")
    here = (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("beyond"))
    index = F.floor(slot / F.col("each"))
    placed = ranked.join(plan, here).select(
        *ranked.columns,
        ((index + F.col("phase")) / F.col("alike")).alias("spread"),
        (F.col("sequence") + index).alias("sequence_id"),
        (F.col("at") + slot % F.col("each") * F.col("length")).alias("offset"),
    )
    columns = [c for c in pieces.columns if c != "place"]
    return (follow_order(placed) if order else placed).select(*columns, "sequence_id", "offset")
