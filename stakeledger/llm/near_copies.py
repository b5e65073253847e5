"""Groups of near copies: ProbMinHash signatures, banding and exact verification.

Shingles of a document arrive as Poisson processes whose rates are their weights.
Each arrival falls on a random place of the signature, and the first one there
stays.  Two signatures agree in a place with the probability Jaccard similarity of
the weighted shingles.  Some bands weigh shingles by how often the document repeats
them.  Most bands weigh all alike, because near copies are defined on sets of shingles
and must be found however often a passage repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.llm.hashing import mix
from stakeledger.llm.shingles import shingle_hashes, word_hashes
from stakeledger.operators.components import connected_components
from stakeledger.session import fresh_dir, shared_root

WORDS = 5
BAND_PLACES = 5
EVEN_BANDS, WEIGHTED_BANDS = 24, 4
HUB_ROUNDS = 2
#: Sorts after every id.
NO_ID = 2**63 - 1
TURN_STEP = 0xD1342543DE82EF95
PARITIES = 1024
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SIGNED = "doc_id long, digest binary, size int, bands array<long>, parities binary"


def signatures(shingles: np.ndarray, weights: np.ndarray, text: np.ndarray, n_texts: int, places: int) -> np.ndarray:
    """ProbMinHash signatures, one row per text; rows of texts without shingles are 0.

    In each round every shingle still in play has its next arrival.  It is out of
    play once that comes later than the last place of its text was taken.
    """
    first = np.full(n_texts * places, np.inf)
    chosen = np.zeros(n_texts * places, np.uint64)
    alone = np.bincount(text, minlength=n_texts)[text] == 1
    chosen.reshape(-1, places)[text[alone]] = shingles[alone, None]  # nothing competes for its places
    shingles, weights, text = shingles[~alone], weights[~alone], text[~alone]
    arrival = np.zeros(len(shingles))
    turn = 0
    while len(shingles):
        turn += 1
        draw = mix(shingles + np.uint64(turn * TURN_STEP % 2**64))
        arrival = arrival - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights
        at = text * places + (mix(draw) % np.uint64(places)).astype(np.int64)
        np.minimum.at(first, at, arrival)
        won = first[at] == arrival
        chosen[at[won]] = shingles[won]
        going = arrival < first.reshape(-1, places).max(axis=1)[text]
        shingles, weights, text, arrival = shingles[going], weights[going], text[going], arrival[going]
    return chosen.reshape(-1, places)


def distinct_shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text in turn, the text of each, and how often it repeats there."""
    found, text = shingle_hashes(words, counts, width)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    first = np.flatnonzero(np.r_[True, (found[1:] != found[:-1]) | (text[1:] != text[:-1])][: len(found)])
    return found[first], text[first], np.diff(np.r_[first, len(found)])


def band_keys(places: np.ndarray, bands: int, seed: int) -> np.ndarray:
    """A key for each text and band from the signature places of the band."""
    keys = np.tile(np.arange(seed, seed + bands, dtype=np.uint64), (len(places), 1))
    for k in range(BAND_PLACES):
        keys = mix(keys + places[:, k::BAND_PLACES])
    return keys


def sign(texts: list[str], width: int) -> tuple[list[bytes], np.ndarray, np.ndarray, list[bytes]]:
    """For each text: a digest of its words, how many distinct shingles, the keys of its bands, its parities.

    A parity is whether an odd number of shingles fall on it.  Every shingle that only
    one of two texts has can change one parity, so they differ in no more parities
    than shingles.
    """
    words, counts = word_hashes(texts)
    found, text, repeats = distinct_shingles(words, counts, width)
    even = signatures(found, np.ones(len(found)), text, len(texts), EVEN_BANDS * BAND_PLACES)
    weighted = signatures(found, repeats.astype(float), text, len(texts), WEIGHTED_BANDS * BAND_PLACES)
    keys = np.hstack([band_keys(even, EVEN_BANDS, 0), band_keys(weighted, WEIGHTED_BANDS, EVEN_BANDS)])
    word_ends = np.cumsum(counts)
    digests = [
        xxhash.xxh3_128_digest(words[e - n : e].tobytes() if n else b"\0" + t.encode("utf-8", "surrogatepass"))
        for t, n, e in zip(texts, counts, word_ends)
    ]
    on = text * PARITIES + ((found >> np.uint64(32)) % np.uint64(PARITIES)).astype(np.int64)
    odd = np.bincount(on, minlength=len(texts) * PARITIES).reshape(-1, PARITIES) % 2
    parities = [row.tobytes() for row in np.packbits(odd.astype(np.uint8), axis=1)]
    return digests, np.bincount(text, minlength=len(texts)), keys.view(np.int64), parities


def signed(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, word ``digest``, shingle count ``size``, ``bands`` (none without words) and ``parities``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for at, until in slices(texts):
                digests, sizes, keys, parities = sign(texts[at:until], width)
                bands = np.where(sizes > 0, keys.shape[1], 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, until - at),
                        pa.array(digests, pa.binary()),
                        pa.array(sizes.astype(np.int32)),
                        pa.ListArray.from_arrays(np.r_[0, np.cumsum(bands)].astype(np.int32), keys[sizes > 0].ravel()),
                        pa.array(parities, pa.binary()),
                    ],
                    ["doc_id", "digest", "size", "bands", "parities"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, SIGNED)


def shingled(docs: DataFrame, width: int) -> DataFrame:
    """``id`` and distinct ``shingles`` of each document, shortened to 32 bits."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for at, until in slices(texts):
                found, text, _ = distinct_shingles(*word_hashes(texts[at:until]), width)
                ends = np.r_[0, np.cumsum(np.bincount(text, minlength=until - at))].astype(np.int32)
                short = (found >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, until - at), pa.ListArray.from_arrays(ends, short)], ["id", "shingles"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(rows, "id long, shingles array<int>")


def slices(texts: list[str], most: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most`` characters together; a longer text is alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def possible(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` that sizes and parities don't rule out; none that reaches the threshold is lost."""

    @F.pandas_udf("int")
    def differences(one: pd.Series, other: pd.Series) -> pd.Series:
        both = [np.frombuffer(b"".join(side), np.uint64).reshape(-1, PARITIES // 64) for side in (one, other)]
        return pd.Series(np.bitwise_count(both[0] ^ both[1]).sum(axis=1, dtype=np.int32))

    sides = [texts.select(F.col("id").alias(s), F.col("size").alias(f"size_{s}"), F.col("parities").alias(f"odd_{s}")) for s in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    close = F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b")
    most = (F.col("size_a") + F.col("size_b")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    return both.where(close).where(differences("odd_a", "odd_b") <= most).select("a", "b")


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose distinct shingles have a Jaccard similarity of at least ``threshold``."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = sets.join(needed, "id", "left_semi")
    of_a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("in_a"))
    of_b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("in_b"))
    sizes = F.size("in_a") + F.size("in_b")
    shared = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.join(of_a, "a").join(of_b, "b").where(shared * (1 + threshold) >= threshold * sizes).select("a", "b")


def rare_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of texts in different classes that may be as alike as ``threshold``.

    ``texts`` has ``id``, ``class`` and ``shingles``.  With the shingles in order of
    rarity, the first one that two texts share must come so early in both that enough
    are left to reach the threshold.  Variants of one text begin with the shingles that
    only they have, so those that differ too much never meet, and a passage that many
    texts have is at the end of the order and brings no pairs.  Only members outside
    the largest class of a shingle look for partners, so a large class costs nothing.
    """
    words = texts.select("id", F.explode("shingles").alias("shingle"))
    usual = words.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
    ordered = words.join(usual, "shingle").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("all"))
    size = F.size("all")
    first = F.slice("all", F.lit(1), (size - F.ceil(size * threshold) + 1).cast("int"))
    early = ordered.select("id", size.alias("size"), F.posexplode(first).alias("place", "of"))
    keys = early.where("of.texts > 1").join(texts.select("id", "class"), "id").select(
        "id", "class", "size", (F.col("size") - F.col("place")).alias("left"), "of.shingle"
    ).checkpoint()
    classes = keys.groupBy("shingle", "class").agg(F.count(F.lit(1)).alias("members"))
    mixed = classes.groupBy("shingle").agg(F.max_by("class", F.struct("members", "class")).alias("largest"), F.count(F.lit(1)).alias("classes"))
    seekers = keys.join(mixed.where("classes > 1"), "shingle").where("class <> largest").drop("largest", "classes")
    others = keys.select("shingle", *[F.col(c).alias(f"its_{c}") for c in ("id", "class", "size", "left")])
    needed = (F.col("size") + F.col("its_size")) * (threshold / (1 + threshold)) - 1e-6
    enough = F.least("left", "its_left") >= needed
    return seekers.join(others, "shingle").where((F.col("class") != F.col("its_class")) & enough).select(
        F.col("id").alias("a"), F.col("its_id").alias("b")
    )


def group_near_copies(docs: DataFrame, threshold: float = 0.8, width: int = WORDS) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document: the smallest id among its near copies.

    Documents are near copies if their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``threshold``, or if a chain of such documents
    links them.  Case and punctuation don't count.  A document with fewer words is
    one shingle; documents without words group only if their texts are equal, a null
    text counting as empty.  Repeated rows stay; rows without ``doc_id`` have the
    class of their exact copies, if any; an empty table gives no rows.

    Texts with equal words are one text from the start.  Texts that share a band
    are first compared with one of them, twice with another choice, which joins
    large groups in few comparisons.  Texts that still share a band with another
    class are then compared wherever their rare shingles allow a link.  None of these
    steps drops a link; only a pair that shares no band is missed, 1 in 14,000 right at
    the default threshold.  Shingles are worked out a second time for the texts that
    share a band, which moves less than keeping those of all texts.
    """
    shared_root(docs.sparkSession)
    with spent_shuffles_removed(docs.sparkSession):
        return find_classes(docs, threshold, width)


@contextmanager
def spent_shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Free the disk that a step's shuffles take as soon as the step is done.

    For jobs of many steps that each store their result, so no shuffle is read again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def find_classes(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """The steps of :func:`group_near_copies`."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "signed-texts")
    signed(docs, width).write.parquet(path)
    rows = spark.read.parquet(path)
    ids = rows.groupBy("digest").agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("id")).checkpoint()
    chosen = ids.select(F.col("id").alias("doc_id")).distinct()
    texts = rows.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id").drop("digest")
    members = texts.select("id", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = members.join(crowded, "band").checkpoint()
    near = members.select("id").distinct()
    texts = texts.select("id", "size", "parities").join(near, "id").checkpoint()
    stored = fresh_dir(spark, "shingled-texts")
    wanted = docs.join(near.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    shingled(wanted, width).dropDuplicates(["id"]).write.parquet(stored)
    sets = spark.read.parquet(stored)
    links = None
    classes = members.select("id", F.col("id").alias("class")).distinct()
    for turn in range(HUB_ROUNDS + 1):
        labelled = members.join(classes, "id")
        split = labelled.groupBy("band").agg(
            F.min("class").alias("low"), F.max("class").alias("high"),
            F.min_by(F.struct("id", "class"), F.xxhash64("id", "band", F.lit(turn))).alias("hub"),
        ).where("low <> high")
        if turn < HUB_ROUNDS:
            pairs = labelled.join(split, "band").where(F.col("class") != F.col("hub.class")).select(F.col("hub.id").alias("a"), F.col("id").alias("b"))
        else:
            apart = labelled.join(split.select("band"), "band").select("id", "class").distinct()
            pairs = rare_pairs(apart.join(sets, "id"), threshold)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        new = verified(possible(pairs, texts, threshold).checkpoint(), sets, threshold).checkpoint()
        if new.isEmpty():
            continue
        links = new if links is None else links.unionByName(new)
        joined = connected_components(links).select("id", F.col("component").alias("joined"))
        classes = members.select("id").distinct().join(joined, "id", "left").select(
            "id", F.coalesce("joined", "id").alias("class")
        ).checkpoint()
    of_text = ids.join(classes, "id", "left").select("digest", F.coalesce("class", "id").alias("class_id"))
    return rows.select("doc_id", "digest").join(of_text, "digest").select("doc_id", F.nullif("class_id", F.lit(NO_ID)).alias("class_id"))
