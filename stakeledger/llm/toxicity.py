"""Toxic texts by compression distance.

One zstandard dictionary is trained on ordinary text, another on words that are far
more frequent in toxic text.  A window of text that the toxic dictionary
compresses better speaks for toxicity.  What counts is the stretch of a text with
the most saved bytes, so a long text does not add up what is far apart.  How many
saved bytes make a text toxic is calibrated on labelled documents that neither
dictionary has seen.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeledger.session import shared_root

#: A window is one word, or a part of a very long one.
WINDOW = re.compile(r"\w{1,32}")
#: What follows a window in its frame.  It compresses alike with any dictionary and keeps frames from being stored raw.
FRAME = b" " * 48
TOXIC_BYTES, ORDINARY_BYTES = 8192, 65536
#: Windows in a stretch.
STRETCH = 50
#: How many times as many toxic texts as ordinary ones must have a word that counts as toxic.
MORE_OFTEN = 20
LEAST_SAVED = 3
MOST_SAVED = 60
KEPT_WINDOWS = 500_000
SAVED = "doc_id long, saved int"


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by their id, from which no label is learned."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train_dictionary(passages: list[str], size: int) -> bytes:
    """A zstandard dictionary; passages too few to train on are the dictionary themselves."""
    samples = [f" {p} ".encode("utf-8", "surrogatepass") for p in passages if p]
    try:
        return zstd.train_dictionary(size, samples).as_bytes()
    except zstd.ZstdError:
        return b"".join(samples)[-size:]


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Dictionaries of toxic and of ordinary text.

    Toxic texts are mostly ordinary too.  Only words that a much larger share of them
    has than of ordinary texts, and that recur after different words, go into the
    toxic dictionary; copies of one text repeat their words after the same ones.
    Ordinary texts may quote such a word or be labelled wrongly, so the shares are
    smoothed and compared, and the ordinary dictionary leaves those words out.
    """
    windows = [WINDOW.findall(t.lower()) for t in toxic]
    usual = [WINDOW.findall(t.lower()) for t in ordinary]
    in_toxic, in_usual = (Counter(w for words in texts for w in set(words)) for texts in (windows, usual))
    least = MORE_OFTEN * (len(toxic) + 1) / (len(ordinary) + 1)
    telling = {w for w, n in in_toxic.items() if n + 0.5 >= least * (in_usual[w] + 0.5)}
    after: dict[str, set[str]] = defaultdict(set)
    for words in windows:
        for before, word in zip(["", *words], words):
            if word in telling:
                after[word].add(before)
    enough = max(3, len(toxic) // 100)
    chosen = {w for w, before in after.items() if len(before) >= enough}
    passages = [" ".join(w for w in words if w in chosen) for words in windows]
    others = [" ".join(w for w in words if w not in chosen) for words in usual]
    return train_dictionary(passages, TOXIC_BYTES), train_dictionary(others, ORDINARY_BYTES)


class Distance:
    """Bytes that the toxic dictionary saves over the ordinary one, window by window."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = self.compressor(toxic), self.compressor(ordinary)
        self.known: dict[str, int] = {}

    @staticmethod
    def compressor(content: bytes) -> zstd.ZstdCompressor:
        parameters = zstd.ZstdCompressionParameters.from_level(
            6, source_size=128, dict_size=len(content), window_log=17, hash_log=15, chain_log=17, search_log=6,
            strategy=zstd.STRATEGY_LAZY, min_match=5, format=zstd.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=parameters)
        return zstd.ZstdCompressor(dict_data=dictionary, compression_params=parameters)

    def saved(self, text: str) -> int:
        """The most bytes saved in one stretch, by its different windows that save enough to count."""
        windows = WINDOW.findall(text.lower())
        different = set(windows)
        if len(self.known) > KEPT_WINDOWS:
            self.known.clear()
        for window in different.difference(self.known):
            framed = b" " + window.encode("utf-8", "surrogatepass") + FRAME
            saved = len(self.ordinary.compress(framed)) - len(self.toxic.compress(framed))
            self.known[window] = saved if saved >= LEAST_SAVED else 0
        telling = {w for w in different if self.known[w]}
        return min(MOST_SAVED, self.densest([(i, w) for i, w in enumerate(windows) if w in telling])) if telling else 0

    def densest(self, telling: list[tuple[int, str]]) -> int:
        """The most bytes that different windows save within one stretch; ``telling`` has their places in order."""
        inside: Counter[str] = Counter()
        first, total, most = 0, 0, 0
        for place, window in telling:
            total += 0 if inside[window] else self.known[window]
            inside[window] += 1
            while telling[first][0] <= place - STRETCH:
                left = telling[first][1]
                inside[left] -= 1
                total -= 0 if inside[left] else self.known[left]
                first += 1
            most = max(most, total)
        return most


def saved_bytes(docs: DataFrame, toxic: bytes, ordinary: bytes) -> DataFrame:
    """``doc_id`` and ``saved`` of every whole text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = Distance(toxic, ordinary)
        for batch in batches:
            saved = [distance.saved(t) if t else 0 for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(saved, pa.int32())], ["doc_id", "saved"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(rows, SAVED)


def calibrate(counts: dict[tuple[int, int], int], toxic: int, ordinary: int) -> list[float]:
    """The chance of toxicity for each number of saved bytes, never falling as it rises.

    ``counts`` has sampled documents by (saved, label); the classes are weighted to
    their sizes among all labels.
    """
    seen = [max(1, sum(n for (_, y), n in counts.items() if y == label)) for label in (0, 1)]
    weighted = np.zeros((MOST_SAVED + 1, 2))
    for (saved, label), n in counts.items():
        weighted[saved, label] = n / seen[label] * (toxic if label else ordinary)
    prior = toxic / max(1, toxic + ordinary)
    blocks: list[list[float]] = []  # toxic weight, all weight, values: neighbours that fall are pooled
    for other, own in weighted:
        blocks.append([own + prior * 0.5, own + other + 0.5, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [b[0] / b[1] for b in blocks for _ in range(int(b[2]))]


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, threshold: float = 0.3) -> DataFrame:
    """How likely each document is toxic: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Learns from at most ``sample_rows`` documents of each label, two thirds for
    the dictionaries and the rest for the calibration, and never from the held-out quarter.
    Only texts count.  Whole texts are searched for their worst stretch; null and empty texts save nothing and
    get the lowest score.  Repeated rows stay; a null ``doc_id`` is not held out.
    Without any toxic label every score is 0.

    The sampled ids are joined by broadcast; their number is bounded by
    ``sample_rows``.
    """
    shared_root(docs.sparkSession)
    given = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = {r["toxic"]: r["n"] for r in given.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = F.xxhash64("doc_id")
    chosen = [
        given.where(F.col("toxic") == label).select("doc_id", "toxic", draw.alias("draw")).orderBy("draw").limit(sample_rows)
        for label in (0, 1)
    ]
    sample = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").checkpoint()
    studied = F.pmod(F.shiftright("draw", 8), F.lit(3)) != 0
    texts: dict[int, list[str]] = {0: [], 1: []}
    for row in sample.where(studied).select("toxic", "text").toLocalIterator():
        texts[row["toxic"]].append(row["text"])
    toxic, ordinary = train_dictionaries(texts[1], texts[0])
    rest = sample.where(~studied)
    counts = saved_bytes(rest, toxic, ordinary).join(F.broadcast(rest.select("doc_id", "toxic").distinct()), "doc_id")
    found = {(r["saved"], r["toxic"]): r["n"] for r in counts.groupBy("saved", "toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    chances = calibrate(found, sizes.get(1, 0), sizes.get(0, 0))
    score = F.element_at(F.array(*[F.lit(float(c)) for c in chances]), F.col("saved") + 1)
    scored = saved_bytes(docs, toxic, ordinary).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
