"""Sketch-based estimates stay within their error bounds; the models beat naive baselines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stakeledger import schemas
from stakeledger.functions.columns import utc_date
from stakeledger.operators import models as M
from stakeledger.operators import transfers as TR
from stakeledger.sources.tables import kind_frames, read_table


def _tx(spark, data_dir, sf="sf0.01"):
    return read_table(spark, os.path.join(data_dir, sf), "transaction_operations")


def test_active_addresses_within_five_percent(spark, data_dir):
    tx = _tx(spark, data_dir)
    est = {r["date"]: r["active_addresses"] for r in TR.approx_active_addresses_daily(tx).collect()}
    applied = tx.where(F.col("status") == "applied")
    sides = applied.select(utc_date("timestamp").alias("date"), F.explode(F.array("source", "destination")).alias("a"))
    exact = {r["date"]: r["n"] for r in sides.groupBy("date").agg(F.count_distinct("a").alias("n")).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, data_dir):
    tx = _tx(spark, data_dir)
    got = TR.approx_amount_quantiles_daily(tx).collect()
    amounts = {}
    for r in tx.where((F.col("status") == "applied") & F.col("amount").isNotNull()).select(
        utc_date("timestamp").alias("d"), "amount"
    ).collect():
        amounts.setdefault(r["d"], []).append(r["amount"])
    for row in got:
        xs = sorted(amounts[row["date"]])
        n = len(xs)
        assert row["transfers"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == row[col]]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_senders_bounds(spark, data_dir):
    tx = _tx(spark, data_dir)
    applied = tx.where(F.col("status") == "applied")
    n = applied.count()
    exact = {r["source"]: r["count"] for r in applied.groupBy("source").count().collect()}
    got = {r["source"]: r["est_transfers"] for r in TR.approx_heavy_senders(tx).collect()}
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, e in got.items():
        assert abs(e - exact[s]) <= 0.001 * n


def _held_out_errors(pred):
    train_mean = pred.where(F.col("split") == "train").agg(F.avg("fee")).first()[0]
    test = pred.where(F.col("split") == "test")
    mae_model = test.agg(F.avg(F.abs(F.col("fee") - F.col("predicted_fee")))).first()[0]
    mae_mean = test.agg(F.avg(F.abs(F.col("fee") - F.lit(train_mean)))).first()[0]
    return test.count(), mae_model, mae_mean


def test_fee_model_learns_a_fee_schedule(spark):
    # Made-up contents whose fee follows a known schedule plus bounded noise.
    ddl = (
        "level bigint, operation_group_index bigint, operation_index bigint, content_index bigint, "
        "internal_operation_index bigint, fee bigint, gas_limit bigint, storage_limit bigint, destination string"
    )
    rows = []
    for i in range(600):
        gas, storage = 1000 + (i * 7919) % 100_000, (i * 31) % 1000
        dest = "KT1c" if i % 3 == 0 else "tz1a"
        fee = 100 + gas // 10 + storage * 2 + (500 if dest.startswith("KT1") else 0) + (i * 13) % 50
        rows.append((i, 3, 0, 0, None, fee, gas, storage, dest))
    tx = spark.createDataFrame(rows, ddl)
    n, mae_model, mae_mean = _held_out_errors(M.fee_estimate_model({"transaction": tx}))
    assert n > 50 and mae_model < 0.1 * mae_mean


def test_fee_model_no_worse_than_mean_on_chain_data(spark, data_dir):
    frames = kind_frames(spark, os.path.join(data_dir, "sf0.01"), schemas.MANAGER_KINDS)
    n, mae_model, mae_mean = _held_out_errors(M.fee_estimate_model(frames))
    assert n > 0 and mae_model <= 1.05 * mae_mean


def test_clusters_cover_every_active_account(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    activity = M.account_activity(
        read_table(spark, root, "transaction_operations"),
        read_table(spark, root, "delegation_operations"),
        read_table(spark, root, "balance_updates"),
        read_table(spark, root, "blocks"),
    )
    clusters = M.account_behavior_clusters(activity)
    assert clusters.count() == activity.count()
    assert clusters.select("cluster").distinct().count() > 1
