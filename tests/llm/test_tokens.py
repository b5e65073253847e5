"""Token counts, packing and matrices against the tokenizer library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stakeledger.llm.matrices import best_fit, token_matrices
from stakeledger.llm.packing import pack_documents, plan_sequences
from stakeledger.llm.token_counts import count_tokens
from stakeledger.llm.vocabularies import WORD_BPE, read_vocabulary

# Two words of 1,024 letters that share every hash built from sums of powers modulo 2**64.
TWINS = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(1024)) for k in (0, 1)]
# Texts made up for the test: contractions, repeats, special strings, accents, ideographs and odd spaces.
TEXTS = [
    None, "", "  ", "It's we'll 'tis!!", "aaaa aaaaaaa aaa", "a <|endoftext|> b<|startoftext|>", "Çà É straße ΣΑΣ",
    "漢字かな 123 4a5", "tab\tline end\x1c", "word " * 3000, "x" * 5000, "It's we'll 'tis!!",
    " ".join(TWINS), *TWINS,
]
SCHEMA = "doc_id long, text string, rank string, length string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_tokenizer(docs, encode):
    got = {r["doc_id"]: r for r in count_tokens(docs, read_vocabulary(), 100).collect()}
    for i, text in enumerate(TEXTS):
        n = len(encode(text))
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 100)
    assert len(got) == len(TEXTS) + 1


def test_pieces_fill_sequences_without_gaps(docs, encode):
    rows = pack_documents(docs, read_vocabulary(), room=64).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*encode(text), 0], "<u4")
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 64))
        assert [r["ids_crc32"] for r in pieces] == [zlib.crc32(ids[s : s + 64].tobytes()) for s in range(0, len(ids), 64)]
    sequences: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) + 1


def test_sequences_keep_the_mixed_order(spark):
    sizes = {"small": 600, "large": 2400}  # weigh 1 to 2 when mixed
    rows = [(i, "word " * (150 + i * 7 % 200), "small" if i < sizes["small"] else "large") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    placed = corpus_pipeline.pack(spark, corpus_pipeline.mix(spark, docs, ""), "").collect()
    last = max(r["sequence_id"] for r in placed)
    assert {r["sequence_id"] for r in placed} == set(range(last + 1)) and last < 1.03 * sum(r["length"] for r in placed) / 2048
    early = [r["doc_id"] < sizes["small"] for r in placed if r["sequence_id"] < last / 3]
    assert abs(sum(early) / len(early) - 1 / 3) < 0.02


def test_an_order_takes_no_more_sequences(spark):
    rows = [(i, "word " * (39 if i < 1100 else 23), i) for i in range(2200)]  # long texts first, then those that fit beside them
    docs = spark.createDataFrame(rows, "doc_id long, text string, place long").repartition(4)
    placed = pack_documents(docs, read_vocabulary(), room=64, order="place").collect()
    assert len(placed) == 2200 and {r["sequence_id"] for r in placed} == set(range(1100))
    assert all(r["sequence_id"] == r["doc_id"] % 1100 for r in placed)
    assert sorted(r["offset"] for r in placed) == [0] * 1100 + [40] * 1100


def test_plan_places_every_piece():
    histogram = {10: 7, 7: 3, 5: 11, 3: 20, 1: 2}
    plan = plan_sequences(histogram, 10)
    for length, n in histogram.items():
        ranks = sorted(r for of, first, beyond, *_ in plan if of == length for r in range(first, beyond))
        assert ranks == list(range(n))


def test_best_fit_takes_the_tightest_row():
    assert best_fit([6, 3, 4, 5, 2], 10) == [[0, 2], [3, 1, 4]]


def test_matrices_give_every_document_back(docs, encode):
    segments: dict[int, dict[int, list[int]]] = {}
    for r in token_matrices(docs.where("doc_id is not null"), read_vocabulary(), room=64).collect():
        ids, places = np.frombuffer(r["input_ids"], "<u2"), np.frombuffer(r["position_ids"], "<u2")
        assert len(ids) == len(places) == 64 and r["cu_seqlens"][-1] == r["n_tokens"]
        for k, (a, b) in enumerate(zip(r["cu_seqlens"], r["cu_seqlens"][1:])):
            assert places[a:b].tolist() == list(range(b - a))
            segments.setdefault(r["doc_ids"][k], {})[r["starts"][k]] = ids[a:b].tolist()
    for i, text in enumerate(TEXTS):
        assert [t for _, part in sorted(segments[i].items()) for t in part] == [*encode(text), 49407]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (count_tokens(empty, read_vocabulary()), pack_documents(empty, read_vocabulary()), token_matrices(empty, read_vocabulary())):
        assert result.count() == 0
