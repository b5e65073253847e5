"""Token id matrices for training: packed rows of equal length in binary columns.

Each task packs the documents it reads, in chunks of bounded size, so nothing is
shuffled and memory does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeledger.llm.merging import merger_for

SCHEMA = (
    "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, starts array<long>, n_tokens int"
)


class RoomTree:
    """Open rows by the room they have left, with a segment tree that finds the tightest fit."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(room + 1)]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """A row with the least room of at least ``length``, and that room."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Indexes of the pieces in each row, longest pieces first, each into the tightest fit."""
    tree, rows = RoomTree(room), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, left = tree.take(lengths[i]) or (len(rows), room)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if left > lengths[i]:
            tree.add(row, left - lengths[i])
    return rows


def token_matrices(
    docs: DataFrame,
    vocabulary: str,
    room: int = 2048,
    end_token: str = "<|endoftext|>",
    chunk_tokens: int = 4_000_000,
) -> DataFrame:
    """Packed rows of ``room`` token ids, ready to be written and mapped into memory.

    ``input_ids`` and ``position_ids`` are little-endian unsigned numbers, 16 bits
    wide where the vocabulary allows it and 32 otherwise; one row of the table is
    one row of the matrix.  ``cu_seqlens`` has the cumulative segment lengths from
    0 to ``n_tokens``; positions start again at 0 in each segment and in the end
    tokens that fill the row.  ``doc_ids`` and ``starts`` say which document, and
    which of its tokens, each segment begins with, so documents longer than a row
    can be put together again without loss.

    Every document ends with ``end_token``; a null or empty text is that token
    alone.  Repeated rows are kept.  An empty table gives no rows.  Other columns
    of ``docs`` are ignored.  ``chunk_tokens`` bounds what a task packs at once.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_for(vocabulary)
        end = merger.special[end_token]
        kind = "<u2" if max(merger.size, room) <= 1 << 16 else "<u4"
        pieces: list[tuple[int, int, np.ndarray]] = []
        held = 0

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                doc_ids = batch.column(0).to_pylist()
                current, parts = 0, []
                for index, ids, counts in merger.encode(batch.column(1).to_pylist()):
                    for i, part in zip(index, np.split(ids.astype(kind), np.cumsum(counts)[:-1])):
                        if i != current:
                            yield doc_ids[current], np.concatenate([*parts, [end]]).astype(kind)
                            current, parts = i, []
                        parts.append(part)
                if parts:
                    yield doc_ids[current], np.concatenate([*parts, [end]]).astype(kind)

        def rows() -> pa.RecordBatch:
            lengths = [len(p[2]) for p in pieces]
            out = []
            for row in best_fit(lengths, room):
                used = [lengths[i] for i in row]
                total = sum(used)
                ids = np.full(room, end, kind)
                ids[:total] = np.concatenate([pieces[i][2] for i in row])
                places = np.concatenate([np.arange(n, dtype=kind) for n in [*used, room - total]])
                bounds = np.r_[0, np.cumsum(used)].tolist()
                out.append(
                    (ids.tobytes(), places.tobytes(), bounds, [pieces[i][0] for i in row], [pieces[i][1] for i in row], total)
                )
            kinds = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32()]
            names = ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "starts", "n_tokens"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

        for doc_id, ids in documents():
            for start in range(0, len(ids), room):
                pieces.append((doc_id, start, ids[start : start + room]))
            held += len(ids)
            if held >= chunk_tokens:
                yield rows()
                pieces.clear()
                held = 0
        if pieces:
            yield rows()

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(packed, SCHEMA)
    return rows.select(F.monotonically_increasing_id().alias("row_id"), "*")
