"""Mixing, sharding, fingerprints, near copies, toxicity and neighbours on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stakeledger.llm.mixing import mix_sources
from stakeledger.llm.near_copies import group_near_copies
from stakeledger.llm.neighbours import search_top
from stakeledger.llm.sharding import shard_documents
from stakeledger.llm.toxicity import Distance, score_toxicity, train_dictionaries
from stakeledger.llm.winnowing import fingerprint_documents

SCHEMA = "doc_id long, text string, lang string, source string, row string, part string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(3, 7))) for _ in range(n)]


def table(spark, texts, source=lambda i: "s"):
    return spark.createDataFrame([(i, t, None, source(i), "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_mix_stays_within_one_block(spark):
    docs = table(spark, ["t"] * 300, lambda i: (None, "a", "b", "b", "b", "b")[i % 6])
    rows = mix_sources(docs, {"a": 3.0, "b": 6.0}, precision=9).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(300)) and len({r["mix_slot"] for r in rows}) == 300
    order = [r["source"] for r in sorted(rows, key=lambda r: r["mix_slot"])]
    share = {"a": 0.3, "b": 0.6, None: 0.1}
    for n in range(1, 150):  # no source is used up before
        for source, weight in share.items():
            assert abs(order[:n].count(source) - n * weight) < 1


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [" ".join(words(i % 400, 5 + i % 90)) for i in range(800)] + [None, "", ""]
    rows = shard_documents(table(spark, texts), shards=4).collect()
    loads, slots, places = {}, {}, {}
    for r in rows:
        loads[r["shard"]] = loads.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        places.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
    assert len(rows) == 803 and max(loads.values()) < 1.02 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in places.values())


def test_one_text_in_all_documents_spreads(spark):
    rows = shard_documents(table(spark, ["the same text"] * 1000), shards=4).collect()
    assert {r["shard"] for r in rows} == {0, 1, 2, 3}


def test_fingerprints_follow_the_text(spark):
    shared = words(1, 40)
    texts = [" ".join(words(2, 60) + shared), " ".join(shared + words(3, 60)), " ".join(words(2, 60) + shared), None, "x", "漢字" * 20]
    rows = {r["doc_id"]: r for r in fingerprint_documents(table(spark, texts)).collect()}
    assert rows[0]["fingerprint"] == rows[2]["fingerprint"] != rows[1]["fingerprint"]
    assert 0.2 < rows[0]["near_next"] < 0.5 < rows[0]["near_edited"]
    assert (rows[3]["n_chars"], rows[5]["n_chars"]) == (0, 40)


def test_near_copies_equal_brute_force(spark):
    base = words(7, 60)
    texts = []
    for i in range(120):  # copies with more and more changed words, and strangers
        changed = list(base)
        for k in range(i % 5):
            changed[(i * 7 + k * 13) % 60] = f"new{i}x{k}"
        texts.append(" ".join(changed))
    texts += [" ".join(words(100 + i, 50)) for i in range(30)] + [None, "", "?!", "two words", "Two, words."]
    sets = []
    for t in texts:
        w = "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else {t or ""})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: r["class_id"] for r in group_near_copies(table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_near_copies_may_repeat_a_passage(spark):
    texts = []
    for i in range(100):  # the second of two copies says a fifth of it 50 times more, and has some words of its own
        text = words(i, 200)
        texts += [" ".join(text), " ".join(text + text[:40] * 50 + words(1000 + i, 15))]
    got = {r["doc_id"]: r["class_id"] for r in group_near_copies(table(spark, texts)).collect()}
    assert [got[i] for i in range(200)] == [i - i % 2 for i in range(200)]


def test_near_copies_of_odd_rows(spark):
    long = " ".join(f"w{i * 7919 % 10007}" for i in range(200_000))
    rows = [(5, long), (3, long + " end"), (None, long), (None, "only here"), (7, "only here"), (7, "only here"), (9, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, group_near_copies(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (None, 3), (None, 7), (7, 7), (7, 7), (9, 8), (8, 8)], key=str)


def test_toxicity_on_held_out_texts(spark):
    insults = ["grublek", "vornash", "plimtok", "zendrik", "quosbat"]  # made up for the test
    texts = []
    for i in range(900):
        text = words(i, 60)
        if i % 5 == 0:
            text[i % 50], text[i % 50 + 5] = insults[i % 4], insults[(i // 5) % 5]
        texts.append(" ".join(text))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(900)], "doc_id long, toxic int")
    docs = table(spark, [*texts, None, ""])
    rows = [r for r in score_toxicity(docs, labels).collect()]
    known = [r for r in rows if r["held_out"] and r["doc_id"] < 900]
    right = sum(r["predicted"] == int(r["doc_id"] % 5 == 0) for r in known)
    assert len(rows) == 902 and right > 0.9 * len(known)
    assert {r["score"] for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}


def test_long_texts_do_not_add_up_to_toxic_ones():
    insults = ["grublek", "vornash", "plimtok", "zendrik", "quosbat"]  # made up for the test
    distance = Distance(" ".join(insults).encode(), " ".join(words(1, 500)).encode())
    far_apart = " ".join(" ".join([w, *words(i, 300)]) for i, w in enumerate(insults))
    together = " ".join([*insults[:3], *words(9, 20)])
    assert 0 < distance.saved(far_apart) < distance.saved(together) == distance.saved(f"{far_apart} {together}")


def test_insults_that_ordinary_texts_quote_are_learned():
    insults = ["grublek", "vornash", "plimtok", "zendrik", "quosbat"]  # made up for the test
    toxic = [" ".join([*words(i, 30), insults[i % 5], *words(i + 999, 5), insults[i // 5 % 5]]) for i in range(200)]
    ordinary = [" ".join(words(5000 + i, 40) + insults[i : i + 1]) for i in range(800)]  # each insult is quoted once
    distance = Distance(*train_dictionaries(toxic, ordinary))
    assert all(distance.saved(w) for w in insults) and not distance.saved(" ".join(words(9999, 40)))


@pytest.mark.parametrize("k", [1, 7])
def test_neighbours_equal_brute_force(spark, k):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(250, 12)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1004, [1.0, 2.0]), (None, [1.0] * 12)]
    got = {tuple(r) for r in search_top(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), every=50, k=k).collect()}
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = set()
    for q in range(0, 250, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(250), -scores)) if i != q][:k]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert got == want


@pytest.mark.parametrize("job", [mix_sources, shard_documents, fingerprint_documents, group_near_copies])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
