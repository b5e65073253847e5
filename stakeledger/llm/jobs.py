"""The text corpus jobs over the tables of a dataset folder, as functions of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeledger.llm.cutting_stock import cut_stock
from stakeledger.llm.filter_audit import audit_filters, document_failures
from stakeledger.llm.matrices import token_matrices
from stakeledger.llm.mixing import mix_sources
from stakeledger.llm.near_copies import group_near_copies
from stakeledger.llm.neighbours import search_top
from stakeledger.llm.packing import pack_documents
from stakeledger.llm.sharding import shard_documents
from stakeledger.llm.token_counts import count_tokens
from stakeledger.llm.toxicity import score_toxicity
from stakeledger.llm.vocabularies import BYTE_BPE, read_vocabulary
from stakeledger.llm.whitening import whiten
from stakeledger.llm.winnowing import fingerprint_documents
from stakeledger.session import prepare
from stakeledger.sources.tables import read_table


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, interleaved so that small sources come up more often than their size says."""
    return mix_sources(read_table(prepare(spark), root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(prepare(spark), root, "documents"), read_vocabulary())


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in sequences of 2,048 tokens."""
    return pack_documents(read_table(prepare(spark), root, "documents"), read_vocabulary())


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, 16 shards of nearly equal bytes."""
    return shard_documents(read_table(prepare(spark), root, "documents"))


def training_matrices(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return token_matrices(read_table(prepare(spark), root, "documents"), read_vocabulary())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding."""
    return search_top(read_table(prepare(spark), root, "embeddings"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and how they hold up against an edit."""
    return fingerprint_documents(read_table(prepare(spark), root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    prepare(spark)
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document."""
    return group_near_copies(read_table(prepare(spark), root, "documents"))


def filter_removals(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes, by source, in every order of the filters."""
    prepare(spark)
    return audit_filters(document_failures(read_table(spark, root, "documents"), read_table(spark, root, "labels")), list("ABCDE"))


def stock_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in sequences of 1,024 tokens, planned as a cutting-stock problem."""
    return cut_stock(read_table(prepare(spark), root, "documents"), read_vocabulary(name=BYTE_BPE))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding; a deviation too large for a long is null."""
    white = whiten(read_table(prepare(spark), root, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
