"""The corpus stages on a small dataset made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline as P
from stakeledger.sources.tables import table_path

INSULTS = ["grublek", "vornash", "plimtok", "zendrik", "quosbat"]  # made up


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 7))) for _ in range(n))


def test_each_stage_decides_and_clean_documents_stay(spark, tmp_path):
    toxic = lambda i: f"{words(i, 30)} {INSULTS[i % 5]} {words(i + 999, 5)} {INSULTS[i // 5 % 5]} {INSULTS[(i + 2) % 5]}"
    texts = [toxic(i) if i % 5 == 0 else words(5000 + i, 40) for i in range(600)]
    copies = [texts[1], texts[2] + " and more", texts[3]]
    docs = [(i, t, None, f"s{i % 3}", i) for i, t in enumerate([*texts, *copies, None, "短い"])]
    root = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, extra long").write.parquet(table_path(root, "documents"))
    labels = [(i, int(i % 5 == 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(table_path(root, "labels"))
    placed = {r["doc_id"] for r in P.run(spark, root).select("doc_id").collect()}
    clean = {i for i in range(600) if i % 5} | {603, 604}
    assert clean <= placed and not placed & {600, 601, 602}
    assert len(placed - clean) < 0.1 * 120  # nearly all toxic documents are gone
