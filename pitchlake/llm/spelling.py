"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Replacing a letter changes a word's letter counts by one up and one down, inserting one
by one up. So near words are near in the space of letter counts, which k-d trees index,
one for each word length. A search walks down with a budget of one gained and one lost
letter and prunes every box that would need more. What is left is compared letter by letter.

On a cluster each length has a coarse tree, fitted on a sample of its words, whose leaves
are cells of about ``CELL`` words. A word is indexed in its own cell and looks up every
cell that its searches reach; each cell is then a task with a fine tree of its own. The
sample has about ``SAMPLE`` words a length at most, so cells only outgrow ``CELL`` beyond half
a billion words of one length. All words are indexed and searched.

Words are runs of Latin letters (``A-Z``, ``a-z``, U+00C0 to U+00FF) with A-Z in lower case.
A NULL or empty text has none. An empty table gives no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored

WORD = re.compile("[a-zÀ-ÿ]+")
#: Different words that a task counts before it passes the counts on.
WORDS_HELD = 500_000
CELL = 10_000
SAMPLE = 50_000
SAMPLE_OF_CELL = 32
LEAF = 48

# Sums of these tell letter counts apart; letters are code points below 256.
LETTER_KEYS = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)
KEY_SHIFT = np.uint32(12)
UNUSED, FORBIDDEN = -1, -2


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n`` for the words of at least ``shortest`` letters that occur at least ``least`` times."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()

        def counted() -> pd.DataFrame:
            words = [w for w in held if len(w) >= shortest]
            return pd.DataFrame({"word": pd.Series(words, dtype=object), "n": np.array([held[w] for w in words], dtype=np.int64)})

        for batch in batches:
            for one in batch["text"]:
                if one:
                    held.update(WORD.findall(lower_ascii(one)))
                if len(held) > WORDS_HELD:
                    yield counted()
                    held.clear()
        yield counted()

    parts = docs.select(F.col(f"`{text}`").alias("text")).mapInPandas(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_matrix(words: pd.Series | list[str]) -> np.ndarray:
    """The letters of words of equal length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


class LetterTree:
    """A k-d tree over the letter counts of words of one length."""

    def __init__(self, letters: np.ndarray, leaf: int):
        self.dimensions = np.unique(letters)
        #: Inner nodes are (dimension, threshold, left, right), leaves the rows of their words.
        self.nodes: list[tuple[int, int, int, int] | np.ndarray] = []
        self.leaf = leaf
        self.build(self.counts(letters), np.arange(len(letters)))

    def counts(self, letters: np.ndarray) -> np.ndarray:
        out = np.empty((len(letters), len(self.dimensions)), dtype=np.int32)
        for i, letter in enumerate(self.dimensions):
            out[:, i] = np.count_nonzero(letters == letter, axis=1)
        return out

    def build(self, counts: np.ndarray, rows: np.ndarray) -> int:
        at = len(self.nodes)
        self.nodes.append(rows)
        if len(rows) > self.leaf:
            # The most even cut at a median or just below one.
            half = len(rows) // 2
            median = np.partition(counts, half, axis=0)[half]
            cuts = np.concatenate([median, median - 1])
            left = np.concatenate([(counts <= median).sum(axis=0), (counts < median).sum(axis=0)])
            best = int(np.argmin(np.abs(left - half)))
            if 0 < left[best] < len(rows):
                dimension, cut = best % len(median), int(cuts[best])
                low = counts[:, dimension] <= cut
                children = self.build(counts[low], rows[low]), self.build(counts[~low], rows[~low])
                self.nodes[at] = (dimension, cut, *children)
        return at

    def search(self, letters: np.ndarray, gain: bool, lose: bool) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the queries whose letter counts, with at most one letter gained and one
        lost, can lie in its box."""
        counts, n = self.counts(letters), len(letters)
        start = [np.full(n, UNUSED if allowed else FORBIDDEN, dtype=np.int16) for allowed in (gain, lose)]
        stack = [(0, np.arange(n), *start)]
        while stack:
            at, query, gained, lost = stack.pop()
            node = self.nodes[at]
            if isinstance(node, np.ndarray):
                yield at, query
                continue
            dimension, cut, left, right = node
            count = counts[query, dimension] + (gained == dimension) - (lost == dimension)
            low = count <= cut
            up = (count == cut) & (gained == UNUSED) & (lost != dimension)
            down = (count == cut + 1) & (lost == UNUSED) & (gained != dimension)
            for child, inside, moved, up_moves in ((left, low | down, down, False), (right, ~low | up, up, True)):
                if inside.any():
                    change = np.where(moved, np.int16(dimension), gained if up_moves else lost)[inside]
                    rest = (lost if up_moves else gained)[inside]
                    stack.append((child, query[inside], *((change, rest) if up_moves else (rest, change))))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.count_nonzero(a != b, axis=1) == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each longer word ``b`` is ``a`` with one more letter."""
    length = a.shape[1]
    before, after = a != b[:, :-1], a != b[:, 1:]
    first = np.where(before.any(axis=1), before.argmax(axis=1), length)
    last = np.where(after.any(axis=1), length - 1 - after[:, ::-1].argmax(axis=1), -1)
    return last < first


def near_pairs(tree: LetterTree, words: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``queries`` and of ``words`` that differ by one letter; queries are as long or one letter shorter."""
    replaced = queries.shape[1] == words.shape[1]
    keys = LETTER_KEYS[np.union1d(words, queries)]
    changes = (keys[:, None] - keys[None, :])[~np.eye(len(keys), dtype=bool)] if replaced else keys
    possible = np.zeros(1 << 20, dtype=bool)
    possible[changes >> KEY_SHIFT] = True
    word_keys = LETTER_KEYS[words].sum(axis=1, dtype=np.uint32)
    query_keys = LETTER_KEYS[queries].sum(axis=1, dtype=np.uint32)
    same = one_replaced if replaced else one_inserted
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at, query in tree.search(queries, gain=True, lose=replaced):
        rows = tree.nodes[at]
        i, j = np.nonzero(possible[(word_keys[rows][None, :] - query_keys[query][:, None]) >> KEY_SHIFT])
        i, j = query[i], rows[j]
        right = same(queries[i], words[j])
        found.append((i[right], j[right]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def coarse_trees(words: DataFrame) -> dict[int, LetterTree | None]:
    """For every word length a tree whose leaves are its cells; None where one cell is enough."""
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    trees: dict[int, LetterTree | None] = dict.fromkeys(sizes)
    for length, size in sizes.items():
        if size > CELL:
            wanted = min(SAMPLE_OF_CELL * size // CELL, SAMPLE)
            drawn = words.where((F.length("word") == length) & (F.pmod(F.xxhash64("word"), F.lit(size)) < wanted)).select("word").collect()
            if drawn:
                trees[length] = LetterTree(letter_matrix([r["word"] for r in drawn]), max(len(drawn) * CELL // size, 1))
    return trees


def spelling_variants(words: DataFrame) -> DataFrame:
    """For each ``word`` (with its ``n``) how many words are near it, its ``form`` and its ``root``.

    The form is the most frequent near word, of equally frequent ones the first in code-point
    order, if it occurs at least twice as often; else NULL. The root is where following the
    forms ends, the word itself if it has none. Words must be different from each other."""
    words = stored(words.select("word", "n"), "words")
    trees = coarse_trees(words)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["word"].str.len()):
                letters = letter_matrix(rows["word"])
                for target, query in ((length, False), (length, True), (length + 1, True)):
                    if target in trees:
                        tree, cells = trees[target], [(0, np.arange(len(rows)))]
                        if tree is not None:
                            cells = list(tree.search(letters, gain=query, lose=query and target == length))
                        at = np.concatenate([i for _, i in cells])
                        cell = np.repeat([c for c, _ in cells], [len(i) for _, i in cells])
                        yield rows.iloc[at].assign(length=target, cell=cell, query=query)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        indexed, out = group[~group["query"]], []
        if len(indexed):
            letters = letter_matrix(indexed["word"])
            tree = LetterTree(letters, LEAF)
            asked = group[group["query"]]
            for length, queries in asked.groupby(asked["word"].str.len()):
                i, j = near_pairs(tree, letters, letter_matrix(queries["word"]))
                out.append((queries, i, indexed, j))
                if length < letters.shape[1]:
                    out.append((indexed, j, queries, i))
        return pd.concat([best_near(*pairs) for pairs in out] or [pd.DataFrame(columns=["word", "n_near", "near", "near_n"])])

    def best_near(words: pd.DataFrame, i: np.ndarray, others: pd.DataFrame, j: np.ndarray) -> pd.DataFrame:
        order = np.lexsort([others["word"], -others["n"]])
        rank = np.empty(len(others), dtype=np.int64)
        rank[order] = np.arange(len(others))
        best_first = np.lexsort([rank[j], i])
        word, first, n_near = np.unique(i[best_first], return_index=True, return_counts=True)
        near = others.iloc[j[best_first][first]]
        return pd.DataFrame(
            {"word": words["word"].to_numpy()[word], "n_near": n_near, "near": near["word"].to_numpy(), "near_n": near["n"].to_numpy()}
        )

    routed = words.mapInPandas(route, "word string, n long, length int, cell int, query boolean")
    near = routed.groupBy("length", "cell").applyInPandas(search, "word string, n_near long, near string, near_n long")
    own = words.select("word", "n", F.lit(0).cast("long").alias("n_near"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    found = own.unionByName(near, allowMissingColumns=True).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")
    )
    often = -F.col("best.n") >= 2 * F.col("n")
    found = stored(
        found.select("word", F.when(often, F.col("best.word")).alias("form"), "n", "n_near", F.when(often, -F.col("best.n")).alias("form_n")),
        "forms",
    )
    return found.join(roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for the words that have a form. Each round doubles the steps taken."""
    steps = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if steps.join(further, "root", "left_semi").isEmpty():
            return steps
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
