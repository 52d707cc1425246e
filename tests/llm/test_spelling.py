"""Spelling variants against a comparison of all pairs of made-up words."""

import itertools
from collections import Counter

import numpy as np
import pytest

from pitchlake.llm import spelling


def near(a, b):
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts):
    others = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if near(a, b):
            others[a].append(b)
            others[b].append(a)
    form = {w: min(o, key=lambda x: (-counts[x], x), default=None) for w, o in others.items()}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(others[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("cell", [10_000, 40])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, cell):
    # Small cells and leaves make trees with many boxes, as large tables do.
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", 3 if cell < 100 else spelling.LEAF)
    draw = np.random.default_rng(4)
    counts = {"".join(draw.choice(list("abcé"), draw.integers(5, 9))): int(draw.integers(3, 90)) for _ in range(900)}
    counts |= {"chain": 3, "chair": 6, "chairs": 12, "stairs": 5, "y" * 3000: 3, "y" * 2999 + "z": 7, "aaaaa": 9, "aaaab": 18, "aaaac": 18}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == variants(counts)
    assert got.count() == len(counts)


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_HELD", 2)
    texts = [None, "", "Straße STRASSE strasse", "straße, Strasse! strasse2 abc abc abc", "ÉTAGE étage Étage étage étage x-straße", "漢字 rare1word"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "`a.text` string, word string")
    got = {r.word: r.n for r in spelling.word_counts(docs, "a.text").collect()}
    assert got == {w: n for w, n in Counter(["straße"] * 3 + ["strasse"] * 4 + ["étage"] * 3).items()}
    assert spelling.spelling_variants(spelling.word_counts(docs.where("false"), "a.text")).count() == 0
