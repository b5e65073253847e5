"""Fingerprints against a plain Python version, over texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
import xxhash

from stakeledger.llm.winnowing import GRAM, PLACE_BITS, WINDOW, fingerprint_documents


def gram_hash(words: list[str]) -> int:
    """The high bits of the words' 64-bit hash, as a signed number."""
    value = 42
    for word in words:
        value = xxhash.xxh64(word.encode(), seed=value).intdigest()
    signed = value - (1 << 64) if value >= 1 << 63 else value
    return signed >> PLACE_BITS


def winnowed(text: str) -> list[tuple[int, int]]:
    """Hash and place of the least gram of each window; of equal ones, the rightmost."""
    words = text.split(" ")
    grams = [gram_hash(words[i : i + GRAM]) for i in range(max(1, len(words) - GRAM + 1))]
    found = []
    for start in range(max(1, len(grams) - WINDOW + 1)):
        window = range(start, min(start + WINDOW, len(grams)))
        best = min(window, key=lambda i: (grams[i], -i))
        if (grams[best], best) not in found:
            found.append((grams[best], best))
    return found


def as_text(found: list[tuple[int, int]]) -> str:
    top = (1 << PLACE_BITS) - 1
    return " ".join(f"{((h << PLACE_BITS) + top - i) % (1 << 64):X}" for h, i in found)


def likeness(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> float:
    one, other = {h for h, _ in a}, {h for h, _ in b}
    return len(one & other) / len(one | other)


def test_fingerprints_equal_plain_python(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["ab", "cd", "ü😀", "efg", "hi"], k=draw.randint(1, 90))) for _ in range(50)]
    texts += [None, "", "one", "a b " * 30 + "a", "same " * 50 + "same", texts[0], "x" * 5000]
    ids = draw.sample(range(-500, 500), len(texts))
    table = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in fingerprint_documents(table).collect()}
    rows = [(i, t or "") for i, t in sorted(zip(ids, texts))]
    assert len(got) == len(rows)
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):  # the first document follows the last
        moved = len(text) // 4
        edited = text[: len(text) - moved] + after[:moved]
        prints = [winnowed(t) for t in (text, edited, after)]
        r = got[doc_id]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r["fingerprint"], r["edited_fingerprint"]) == (as_text(prints[0]), as_text(prints[1]))
        assert (r["near_edited"], r["near_next"]) == pytest.approx((likeness(prints[0], prints[1]), likeness(prints[0], prints[2])))
