"""The filter audit against a plain walk through every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from stakeledger.llm.filter_audit import audit_filters, document_failures

DOCS = "doc_id long, text string, source string, good string"
LABELS = "doc_id long, quality int, toxic int"
PROSE = " ".join(f"word{i}" for i in range(60))
# Made-up texts: clean, short, repetitive, shouting, with markup, copies, blanks of every kind, null.
TEXTS = [
    (1, PROSE, "web", "x"),
    (2, "too short", "web", "x"),
    (3, "again " * 80, "web", "x"),
    (4, PROSE.upper(), "books", "x"),
    (5, PROSE + " 5 % & more", "books", "x"),
    (6, PROSE, "books", "x"),
    (7, PROSE, None, "x"),
    (8, None, "web", "x"),
    (9, "", "", "x"),
    (10, "a b c\x0bd\x1fe " * 30, "web", "x"),
    (3, "again " * 80, "web", "x"),
    (None, PROSE, "web", "x"),
    (12, "A# " * 60, "books", "x"),
]
MARKS = [(1, 1, 0), (3, 0, 1), (4, 1, 1), (6, 1, 0), (6, 0, 1), (12, 0, 1), (99, 1, 1)]


def failed(doc_id: int | None, text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    out = set()
    if len(words) < 50:
        out.add("A")
    if 100 * len(set(words)) < 65 * len(words):
        out.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text):
        out.add("C")
    if re.search(r"[#$%&*|]", text):
        out.add("D")
    if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _, _ in TEXTS):
        out.add("E")
    return out


def expected() -> dict[tuple[str, str, int], tuple[int, ...]]:
    good = {i for i, quality, _ in MARKS if quality == 1}
    toxic = {i for i, _, bad in MARKS if bad == 1}
    result = {}
    for part in {s or "" for _, _, s, _ in TEXTS}:
        rows = [(i, failed(i, t or "")) for i, t, s, _ in TEXTS if (s or "") == part]
        by_filter: Counter[str] = Counter()
        steps = {}
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                by_filter[name] += len(gone)
                failing = [r for r in rows if name in r[1]]
                steps["".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(r[1] == {name} for r in rows),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone),
                )
        for (order, step), counts in steps.items():
            result[part, order, step] = (*counts, by_filter[order[step - 1]])
    return result


def test_every_order_as_if_applied(spark):
    facts = document_failures(spark.createDataFrame(TEXTS, DOCS), spark.createDataFrame(MARKS, LABELS))
    rows = audit_filters(facts, list("ABCDE")).collect()
    assert len(rows) == 3 * 120 * 5
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == expected()


def test_empty_table(spark):
    facts = document_failures(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert audit_filters(facts, list("ABCDE")).count() == 0
