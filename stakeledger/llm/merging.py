"""Byte-pair token ids of many texts at once, in ragged numpy arrays.

A :class:`WordMerger` reads the vocabulary file of a BPE tokenizer that has
lower-case words, word ends and byte symbols.  The characters of a batch of
texts lie in one array.  Words are cut by character class, equal words are
found by a 64-bit hash and merged once.  In each merging round every
word finds its lowest-ranked neighbouring pair and merges all occurrences of
that pair at once, so the number of rounds depends on the longest word and not
on the number of words.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from stakeledger.llm.hashing import run_hashes

BATCH_CHARS = 3_000_000
KNOWN_WORDS = 1_500_000
SPACE, LETTER, DIGIT, OTHER, UNKNOWN = range(5)
#: Letters that stay with an apostrophe before them, as the tokenizer's pattern lists them.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
BEYOND_LATIN_1 = re.compile("[^\0-ÿ]")
NO_PAIR = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes ``start .. start + size - 1`` of every piece, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def groups_of(texts: list[str | None], most: int = BATCH_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Texts with their index, in groups of about ``most`` characters.

    No token crosses white space, so a longer text is cut at spaces.
    """
    group, size = [], 0
    for i, text in enumerate(texts):
        text = text or ""
        at = 0
        while True:
            cut = text.find(" ", at + most)
            part = text[at:cut] if cut >= 0 else text[at:]
            if size and size + len(part) > most:
                yield group
                group, size = [], 0
            group.append((i, part))
            size += len(part)
            if cut < 0:
                break
            at = cut
    if group:
        yield group


class WordMerger:
    """Token ids of texts, by merging the words of a batch in step."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, ids = spec["model"], spec["model"]["vocab"]
        end = model["end_of_word_suffix"]
        self.size = max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.normalize = Tokenizer.from_str(vocabulary).normalizer.normalize_str
        self.classes = np.full(0x110000, UNKNOWN, np.uint8)
        self.inner = np.array([ids[c] for c in byte_characters()], np.int32)
        self.final = np.array([ids[c + end] for c in byte_characters()], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.made = np.array([ids[a + b] for a, b in pairs], np.int32)
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.known_starts = self.known_sizes = np.empty(0, np.int64)
        self.known_ids = np.empty(0, np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def merge(self, raw: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words, end to end, and how many each word has.

        ``raw`` holds the words' bytes, ``lengths`` how many each word has.
        """
        symbols = self.inner[raw]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[raw[last]]
        word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        rank = np.full(len(symbols), NO_PAIR, np.int32)
        stale = np.flatnonzero(word[:-1] == word[1:])
        done_ids, done_words = [], []
        while len(symbols):
            rank[stale] = self.pair_ranks(symbols[stale], symbols[stale + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            finished = lowest == NO_PAIR
            done_ids.append(symbols[finished])
            done_words.append(word[finished])
            hits = np.flatnonzero((rank == lowest) & ~finished)
            # In a run such as "aaa" the pairs overlap: every second one merges, from the left.
            place = np.arange(len(hits))
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hits) != 1], place, 0))
            hits = hits[(place - run) % 2 == 0]
            symbols[hits] = self.made[rank[hits]]
            keep = ~finished
            keep[hits + 1] = False
            new_place = np.cumsum(keep) - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            merged = new_place[hits]
            rank[merged] = NO_PAIR
            around = np.zeros(len(word) + 1, bool)
            around[merged] = around[merged - 1] = True
            stale = np.flatnonzero(around[: max(len(word) - 1, 0)])
            stale = stale[word[stale] == word[stale + 1]]
        owner = np.concatenate(done_words) if done_words else np.empty(0, np.int32)
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate(done_ids)[order] if done_ids else owner
        return ids, np.bincount(owner, minlength=len(lengths))

    def classify(self, codes: np.ndarray) -> np.ndarray:
        """The class of each character, as the tokenizer's own pattern engine sees it."""
        found = self.classes[codes]
        if (found == UNKNOWN).any():
            new = np.unique(codes[found == UNKNOWN])
            for kind, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (SPACE, r"\s"), (OTHER, r"[^\s\p{L}\p{N}]")):
                split = Split(Regex(pattern), "removed", invert=True)
                text = "".join(map(chr, new))
                hit = {ord(c) for c, _ in split.pre_tokenize_str(text)}
                self.classes[[c for c in new if int(c) in hit]] = kind
            found = self.classes[codes]
        return found

    def word_starts(self, codes: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """Marks the first character of each word: runs of letters, single digits, runs of other signs."""
        before = np.r_[np.uint8(SPACE), kind[:-1]]
        start = (kind != SPACE) & ((kind != before) | (kind == DIGIT))
        quotes = np.flatnonzero((codes == ord("'")) & start)
        for tail in CONTRACTIONS:
            at = quotes[quotes + len(tail) < len(codes)]
            for k, c in enumerate(tail, 1):
                at = at[codes[at + k] == ord(c)]
            start[at + 1] = False
            after = at + len(tail) + 1
            after = after[after < len(codes)]
            start[after] = kind[after] != SPACE
        return start

    def plain(self, text: str) -> str:
        """The text as the tokenizer normalises it; its white space may differ."""
        # Nothing composes in ASCII and Latin-1, and their white space needs no change here.
        return text.lower() if text.isascii() or not BEYOND_LATIN_1.search(text) else self.normalize(text)

    def encode_group(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts without special strings, end to end, and how many each text has."""
        plain = [self.plain(t) for t in texts]
        codes = np.frombuffer("\n".join([*plain, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = self.classify(codes)
        start = self.word_starts(codes, kind)
        first = np.flatnonzero(start)
        if not len(first):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        # A word ends where the next one starts or at white space, whichever comes first.
        spaces = np.flatnonzero(kind == SPACE)
        last = np.minimum(np.r_[first[1:], len(codes)], spaces[np.searchsorted(spaces, first)])
        hashes = run_hashes(codes, first, last)
        unique, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        where = self.look_up(unique, first[at], (last - first)[at], codes)
        sizes = self.known_sizes[where][inverse]
        ids = self.known_ids[ragged(self.known_starts[where][inverse], sizes)]
        text_ends = np.cumsum([len(p) + 1 for p in plain])
        tokens = np.r_[0, np.cumsum(sizes)]
        return ids, np.diff(tokens[np.r_[0, np.searchsorted(first, text_ends)]])

    def look_up(self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Where the ids of each word lie, after merging the words not met before."""
        if len(self.known) + len(hashes) > KNOWN_WORDS:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        new = self.known[np.minimum(at, len(self.known) - 1)] != hashes if len(self.known) else np.ones(len(hashes), bool)
        if new.any():
            chars = codes[ragged(starts[new], lengths[new])]
            wide = 1 + (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)
            raw = np.frombuffer(chars.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
            ids, sizes = self.merge(raw, np.add.reduceat(wide, np.r_[0, np.cumsum(lengths[new])[:-1]]))
            put = at[new]
            self.known = np.insert(self.known, put, hashes[new])
            self.known_starts = np.insert(self.known_starts, put, len(self.known_ids) + np.cumsum(sizes) - sizes)
            self.known_sizes = np.insert(self.known_sizes, put, sizes)
            self.known_ids = np.concatenate([self.known_ids, ids])
            at = np.searchsorted(self.known, hashes)
        return at

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """Groups of texts: their indexes, their token ids end to end, how many each has.

        A text that is very long or holds special strings comes in several parts,
        one after the other, with the same index.
        """
        for group in groups_of(texts):
            index, parts, marks = [], [], []
            for i, text in group:
                pieces = self.special_pattern.split(text) if "<" in text else [text]
                for k, piece in enumerate(pieces):
                    index.append(i)
                    parts.append(piece if k % 2 == 0 else "")
                    marks.append(self.special[piece] if k % 2 else -1)
            ids, counts = self.encode_group(parts)
            special = np.flatnonzero(np.array(marks) >= 0)
            if len(special):
                ids = np.insert(ids, np.cumsum(counts)[special], np.array(marks)[special])
                counts[special] = 1
            yield index, ids, counts

    def count_tokens(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text."""
        total = np.zeros(len(texts), np.int64)
        for index, _, counts in self.encode(texts):
            np.add.at(total, index, counts)
        return total


@functools.lru_cache(maxsize=2)
def merger_for(vocabulary: str) -> WordMerger:
    """One merger for each vocabulary and worker process."""
    return WordMerger(vocabulary)
