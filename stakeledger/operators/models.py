"""Learned models over operations and accounts, with Spark ML.

Features are built with DataFrame aggregations; fitting uses Spark ML's
distributed estimators (normal-equation linear regression, k-means), so
training data never leaves the executors.  Splits are deterministic hashes
of the row key, so every run trains and evaluates on the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeledger.functions.columns import is_applied

_CONTENT_KEY = ["level", "operation_group_index", "operation_index", "content_index"]


def destination_type(col: str = "destination") -> Column:
    """``contract`` for ``KT1`` addresses, ``account`` for others, ``none`` without destination."""
    c = F.col(col)
    return F.when(c.isNull(), "none").when(c.startswith("KT1"), "contract").otherwise("account")


def fee_features(frames: dict[str, DataFrame]) -> DataFrame:
    """Top-level manager contents (identical repeats once) with fee and its predictors."""
    parts = []
    for kind, df in frames.items():
        dest = F.col("destination") if "destination" in df.columns else F.lit(None).cast("string")
        parts.append(
            df.where(F.col("internal_operation_index").isNull()).select(
                *_CONTENT_KEY,
                F.lit(kind).alias("operation_kind"),
                F.col("fee").cast("double").alias("fee"),
                F.coalesce(F.col("gas_limit"), F.lit(0)).cast("double").alias("gas_limit"),
                F.coalesce(F.col("storage_limit"), F.lit(0)).cast("double").alias("storage_limit"),
                dest.alias("destination"),
            )
        )
    rows = reduce(DataFrame.unionByName, parts).distinct().where(F.col("fee").isNotNull())
    key = F.concat_ws(":", *[F.col(c).cast("string") for c in _CONTENT_KEY], F.col("operation_kind"))
    return rows.select(
        *_CONTENT_KEY,
        "operation_kind",
        "fee",
        "gas_limit",
        "storage_limit",
        destination_type().alias("destination_type"),
        F.when(F.abs(F.xxhash64(key)) % 5 == 0, "test").otherwise("train").alias("split"),
    )


def fee_estimate_model(frames: dict[str, DataFrame]) -> DataFrame:
    """Fit a linear fee model on the training split; predict every content.

    Output: the content key, kind, actual fee, predicted fee and split, so
    held-out error can be measured on the ``test`` rows.
    """
    data = fee_features(frames)
    stages = [
        StringIndexer(inputCols=["operation_kind", "destination_type"], outputCols=["kind_ix", "dest_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["kind_ix", "dest_ix"], outputCols=["kind_vec", "dest_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["kind_vec", "dest_vec", "gas_limit", "storage_limit"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="fee", predictionCol="predicted_fee", solver="normal", regParam=1e-6),
    ]
    model = Pipeline(stages=stages).fit(data.where(F.col("split") == "train"))
    return model.transform(data).select(
        *_CONTENT_KEY, "operation_kind", "fee", F.col("predicted_fee"), "split"
    )


def account_activity(
    transactions: DataFrame, delegations: DataFrame, updates: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Per address: transfers and volumes both ways, fees paid, contract calls, delegations, blocks baked."""
    applied = transactions.where(is_applied())
    sent = applied.groupBy(F.col("source").alias("address")).agg(
        F.count(F.lit(1)).alias("sent"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("sent_volume"),
        F.sum(F.when(F.col("destination").startswith("KT1"), 1).otherwise(0)).alias("contract_calls"),
    )
    received = applied.groupBy(F.col("destination").alias("address")).agg(
        F.count(F.lit(1)).alias("received"), F.coalesce(F.sum("amount"), F.lit(0)).alias("received_volume")
    )
    fees = (
        updates.where((F.col("type") == "operation_metadata") & (F.col("kind") == "contract") & (F.col("change") < 0))
        .groupBy(F.col("contract").alias("address"))
        .agg((-F.sum("change")).alias("fees_paid"))
    )
    deleg = delegations.where(is_applied()).groupBy(F.col("source").alias("address")).agg(
        F.count(F.lit(1)).alias("delegations")
    )
    baked = blocks.where(F.col("baker").isNotNull()).groupBy(F.col("baker").alias("address")).agg(
        F.count(F.lit(1)).alias("blocks_baked")
    )
    out = reduce(
        lambda a, b: a.join(b, "address", "full_outer"), [sent, received, fees, deleg, baked]
    ).where(F.col("address").isNotNull())
    metrics = ["sent", "sent_volume", "received", "received_volume", "fees_paid", "contract_calls", "delegations", "blocks_baked"]
    return out.select("address", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])


def account_behavior_clusters(activity: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means clusters of accounts over log-scaled, standardised activity metrics."""
    metrics = [c for c in activity.columns if c != "address"]
    logged = activity.select("address", *metrics, *[F.log1p(F.col(m).cast("double")).alias(f"log_{m}") for m in metrics])
    stages = [
        VectorAssembler(inputCols=[f"log_{m}" for m in metrics], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(logged)
    return model.transform(logged).select("address", F.col("cluster").cast("bigint").alias("cluster"), *metrics)
