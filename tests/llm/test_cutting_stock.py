"""Cutting-stock packing: an exact round trip of token ids, and little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stakeledger.llm.cutting_stock import cut_stock, halvings
from stakeledger.llm.vocabularies import BYTE_BPE, read_vocabulary

DOCS = "doc_id long, text string, start string, size int"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return read_vocabulary(name=BYTE_BPE)


def check(rows, texts: list[tuple], room: int) -> float:
    """Every id is in one piece, every sequence is gapless; returns the share of padding."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))
    ids = {t[0]: np.array([*tokenizer.encode(t[1] or "", add_special_tokens=False).ids, 0], "<u4") for t in texts}
    times = {i: sum(t[0] == i for t in texts) for i in ids}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes())
        pieces[r["doc_id"]] += range(r["start"], r["start"] + r["length"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i: sorted(p) for i, p in pieces.items()} == {i: sorted([*range(len(ids[i]))] * times[i]) for i in ids}
    padded = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= room
        padded += 0 if len(halvings(end)) == 1 else room - end
    return padded / sum(map(len, pieces.values()))


def test_round_trip_of_odd_texts(spark, vocabulary):
    texts = [
        (1, None, "x", 1), (2, "", "x", 1), (3, "One <|endoftext|> in the middle, and 'quotes' it's.", "x", 1),
        (4, "long text " * 3000, "x", 1), (5, "日本語 ünï \U0001f600\n\n  x", "x", 1), (5, "日本語 ünï \U0001f600\n\n  x", "x", 1),
    ]
    check(cut_stock(spark.createDataFrame(texts, DOCS), vocabulary).collect(), texts, 1024)


def test_little_padding(spark, vocabulary):
    draw = random.Random(1)
    texts = [(i, "a " * int(draw.expovariate(1 / 300)), "x", 1) for i in range(3000)]
    rows = cut_stock(spark.createDataFrame(texts, DOCS), vocabulary).collect()
    assert check(rows, texts, 1024) < 0.015
    assert len(rows) < 1.3 * len(texts)


def test_lengths_that_never_fit_together(spark, vocabulary):
    texts = [(i, " a" * 600, "x", 1) for i in range(200)]
    assert check(cut_stock(spark.createDataFrame(texts, DOCS), vocabulary).collect(), texts, 1024) == 0


def test_empty_table(spark, vocabulary):
    assert cut_stock(spark.createDataFrame([], DOCS), vocabulary).count() == 0
