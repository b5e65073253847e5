"""Runs of words as numbers, worked out for many texts at once."""

from __future__ import annotations

import numpy as np

from stakeledger.llm.hashing import mix, run_hashes

#: Bytes of words: ASCII letters and digits, and every byte of other characters.
IN_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, case ignored, and how many words each text has."""
    raw = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([b"", *raw, b""]), np.uint8)
    inside = IN_WORD[data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, last = change[::2], change[1::2]
    hashes = run_hashes(data, first, last)
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    return hashes, np.diff(np.r_[0, np.searchsorted(first, text_ends, "right")])


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``width`` words, and the text it is from.

    A text with fewer words has one shorter run, one without words none.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.cumsum(counts) - counts
    place = np.arange(len(words)) - starts[text]
    runs = np.flatnonzero((place + width <= counts[text]) | (place == 0))
    padded = np.r_[words, np.zeros(width, np.uint64)]
    left = (counts[text] - place)[runs]
    total = np.zeros(len(runs), np.uint64)
    for k in range(width):
        total = mix(total + np.where(k < left, padded[runs + k], np.uint64(0)) + np.uint64(k + 1))
    return total, text[runs]
