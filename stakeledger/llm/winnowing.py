"""Fingerprints of documents that survive edits elsewhere in the text.

Every run of ``gram`` words is hashed, and each window of ``window`` neighbouring
hashes keeps its least one, the rightmost if several are equal.  Two texts that
share a passage of ``window + gram - 1`` words are sure to share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GRAM, WINDOW = 3, 4
#: Where words end.  Ideographs, written without spaces, are words each.
BREAK = r"\s+|(?=\p{IsIdeographic})"
#: The low bits of an entry hold its place, counted down, so that the least of equal hashes is the rightmost.
PLACE_BITS = 31
PLACES = (1 << PLACE_BITS) - 1


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``use`` needs it for the elements of an array."""
    return F.transform(F.array(value), use)[0]


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The chosen entries of a text, in order; hash in the high bits, place in the low ones.

    A text shorter than a gram is one gram; fewer grams than a window are one
    window; an empty text has one entry.
    """

    def entries(words: Column) -> Column:
        def entry(word: Column, i: Column) -> Column:
            rolled = F.xxhash64(word, *[F.get(words, i + k) for k in range(1, gram)])
            return rolled.bitwiseAND(F.lit(~PLACES)) + (F.lit(PLACES) - i)

        return F.slice(F.transform(words, entry), F.lit(1), F.greatest(F.lit(1), F.size(words) - (gram - 1)))

    def least_near(values: Column) -> Column:
        return F.transform(values, lambda x, i: F.least(x, *[F.get(values, i + k) for k in range(1, window)]))

    def chosen(values: Column) -> Column:
        windows = F.greatest(F.lit(1), F.size(values) - (window - 1))
        return F.array_distinct(F.slice(least_near(values), F.lit(1), windows))

    return once(once(F.split(text, BREAK), entries), chosen)


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints, 0 to 1."""

    def hashes(entries: Column) -> Column:
        return F.array_distinct(F.transform(entries, lambda e: F.shiftright(e, PLACE_BITS)))

    def shared(pair: Column) -> Column:
        both = F.size(F.array_intersect(pair["a"], pair["b"]))
        return F.transform(F.array(both), lambda n: n / (F.size(pair["a"]) + F.size(pair["b"]) - n))[0]

    return once(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), shared)


def as_text(entries: Column) -> Column:
    """The entries, hash and place together, as hexadecimal numbers."""
    return F.array_join(F.transform(entries, F.hex), " ")


def id_ranges(docs: DataFrame, ranges: int) -> Callable[[Column], Column]:
    """A function that gives an id its range; the ranges hold about as many documents each."""
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 20 * ranges)).first()[0] if shares else []
    bounds = sorted(set(found or []))
    steps = [1 << b for b in reversed(range(len(bounds).bit_length()))]

    def range_of(doc_id: Column) -> Column:
        if not bounds:
            return F.lit(0)
        known = F.array(*[F.lit(b) for b in bounds])

        def halve(at: Column, step: Column) -> Column:
            further = (at + step <= len(bounds)) & (F.get(known, at + step - 1) <= doc_id)
            return F.when(further, at + step).otherwise(at)

        return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), halve)

    return range_of


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``range``, with a copy of the following range's first document as ``borrowed``.

    In each range, sorted by ``borrowed`` and ``doc_id``, every document is then
    followed by the next one in the whole table; the first follows the last.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_of = id_ranges(docs, ranges)
    own = docs.withColumn("range", range_of(F.col("doc_id")))
    heads = own.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    in_order = Window.orderBy("range")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row per range; their number is set by the shuffle partitions.
    following = heads.select(
        F.coalesce(F.lead("doc_id").over(in_order), F.first("doc_id").over(everything)).alias("doc_id"),
        F.col("range"),
    )
    borrowed = docs.join(F.broadcast(following), "doc_id").select("doc_id", "text", "range", F.lit(True).alias("borrowed"))
    return own.select("doc_id", "text", "range", F.lit(False).alias("borrowed")).unionByName(borrowed)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and how they hold up against an edit and a stranger.

    The edited text has its last quarter of characters replaced by as many from
    the start of the next document, or all of that one if it is shorter.  Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: the likeness to the
    edited text and to the next document.  Null texts count as empty.  Repeated rows
    stay.  Rows without ``doc_id`` are compared with their neighbours in the first
    range.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    in_range = Window.partitionBy("range").orderBy("borrowed", "doc_id", "text")
    printed = with_next(texts).withColumn("entries", winnow(F.col("text")))
    paired = printed.select(
        "doc_id",
        "text",
        "borrowed",
        "entries",
        F.coalesce(F.lead("text").over(in_range), F.lit("")).alias("next_text"),
        F.lead("entries").over(in_range).alias("next_entries"),
    ).where(~F.col("borrowed"))
    n_chars = F.char_length("text")
    moved = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - moved), F.substring("next_text", F.lit(1), moved))
    changed = paired.select("doc_id", n_chars.cast("long").alias("n_chars"), "entries", "next_entries", edited.alias("edited"))
    both = changed.withColumn("edited_entries", winnow(F.col("edited")))
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("entries")).alias("fingerprint"),
        as_text(F.col("edited_entries")).alias("edited_fingerprint"),
        likeness(F.col("entries"), F.col("edited_entries")).alias("near_edited"),
        F.coalesce(likeness(F.col("entries"), F.col("next_entries")), F.lit(0.0)).alias("near_next"),
    )
