"""Prepare a text corpus for training: drop toxic texts and near copies, mix the sources, pack the rest.

``STAGES`` lists the stages in order.  Each takes the documents its predecessor
kept, and its result is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.llm.mixing import mix_sources
from stakeledger.llm.near_copies import group_near_copies
from stakeledger.llm.packing import pack_documents
from stakeledger.llm.toxicity import score_toxicity
from stakeledger.llm.vocabularies import read_vocabulary
from stakeledger.session import fresh_dir, prepare
from stakeledger.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not rejected; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the dataset's labels, does not call toxic."""
    scores = score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, scores.where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    return without(docs, group_near_copies(docs).where("doc_id <> class_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``mix_slot``: their place in an order in which the sources keep their target weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in the training sequences, which follow the mixed order."""
    return pack_documents(docs, read_vocabulary(), order="mix_slot")


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder and return the last result."""
    docs = read_table(prepare(spark), sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
