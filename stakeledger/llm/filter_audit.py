"""How filters interact: what each one removes in every order they could be applied in.

A document leaves at the first filter that it fails.  With a row of costs for each
set of failed filters (0 where it fails, more than any place elsewhere) and the place
of each filter in each order, that step is a matrix product in which sums take the
place of products and the minimum takes the place of sums.  Documents count only
through how many fail each set of filters, so the product does not grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeledger.session import shared_root

REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)
BLANKS = r"[\x20\x09-\x0D]+"


def removal_steps(fails: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step, from 1, at which each set of failures leaves under each order; one past the last if it never does.

    ``fails`` has a row of booleans for each set, ``orders`` the filters' indexes in
    the order applied.
    """
    never = orders.shape[1] + 1
    places = np.argsort(orders, axis=1) + 1
    costs = np.where(fails, 0, never)
    return np.minimum((costs[:, None, :] + places[None, :, :]).min(axis=2), never)


def audit_filters(facts: DataFrame, filters: list[str]) -> DataFrame:
    """What each filter removes, for every part, order of the filters and step.

    ``facts`` has one row per document: ``part``, one boolean column per filter that
    says whether the document fails it (null: it doesn't), and the booleans ``good``
    and ``toxic``.  Filter names are single letters.  Each result row counts, within
    its part, documents ``kept`` after the step, ``removed`` by it (``good_lost`` and
    ``toxic_lost`` of them), ``redundant`` (failing its filter, removed earlier) and
    ``unique_fails`` (failing no other filter); ``shapley`` is what the filter
    removes in all orders together.  A null part is an empty string; an empty table
    gives no rows.
    """
    bits = [F.coalesce(F.col(name), F.lit(False)).cast("long") * (1 << i) for i, name in enumerate(filters)]
    tagged = facts.select(F.coalesce("part", F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("failed"), "good", "toxic")
    cells = tagged.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    orders = np.array(list(permutations(range(len(filters)))))
    names = ["".join(filters[i] for i in order) for order in orders]
    steps = len(filters)

    def report(of_part: pd.DataFrame) -> pd.DataFrame:
        fails = (of_part["failed"].to_numpy()[:, None] >> np.arange(steps)) & 1 == 1
        left_at = removal_steps(fails, orders)
        weights = of_part[["documents", "good", "toxic"]].to_numpy()
        counts = np.zeros((len(orders), steps + 2, 3), np.int64)
        np.add.at(counts, (np.arange(len(orders))[None, :], left_at), weights[:, None, :])
        removed = counts[:, 1:-1]
        documents = weights[:, 0]
        by_filter = np.zeros(steps, np.int64)
        np.add.at(by_filter, orders, removed[:, :, 0])
        failing = documents @ fails
        only = documents @ (fails & (fails.sum(axis=1) == 1)[:, None])
        return pd.DataFrame(
            {
                "part": of_part["part"].iloc[0],
                "filter_order": np.repeat(names, steps),
                "step": np.tile(np.arange(1, steps + 1), len(orders)),
                "kept": (documents.sum() - np.cumsum(removed[:, :, 0], axis=1)).ravel(),
                "removed": removed[:, :, 0].ravel(),
                "redundant": (failing[orders] - removed[:, :, 0]).ravel(),
                "unique_fails": only[orders].ravel(),
                "good_lost": removed[:, :, 1].ravel(),
                "toxic_lost": removed[:, :, 2].ravel(),
                "shapley": by_filter[orders].ravel(),
            }
        )

    return cells.groupBy("part").applyInPandas(report, REPORT)


def text_failures(text: Column, words: Column) -> Iterator[Column]:
    """The filters that look at one text alone: A short, B repetitive, C shouting, D with markup signs."""
    yield (F.size(words) < 50).alias("A")
    yield (100 * F.size(F.array_distinct(words)) < 65 * F.size(words)).alias("B")
    yield (100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text)).alias("C")
    yield text.rlike(r"[#$%&*|]").alias("D")


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each document its source as ``part``, whether it fails filters A to E, and its labels.

    Words are runs between blanks, case-sensitive; a null text is empty.  A: fewer
    than 50 words.  B: under 65% of them distinct.  C: over 5% of the characters are
    capital letters A to Z.  D: any of ``#$%&*|``.  E: some document with a smaller
    id has the same text.  A document without an id never fails E; repeated rows
    count one by one and are not copies of each other.  Documents without labels are
    neither good nor toxic; of several labels, any that says so counts.

    First copies are found by digest and joined back by id, so a text that very many
    documents share is never gathered in one task.
    """
    shared_root(docs.sparkSession)
    whole = docs.select("doc_id", F.col("source").alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    cut = whole.withColumn("words", F.array_remove(F.split("text", BLANKS), ""))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    facts = cut.select("doc_id", "part", digest, *text_failures(F.col("text"), F.col("words"))).checkpoint()
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    later = (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E")
    joined = facts.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    return joined.select("part", *"ABCD", later, "good", "toxic")
