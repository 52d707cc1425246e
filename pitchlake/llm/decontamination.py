"""Benchmark decontamination by SimHash windows and exact verification.

Every benchmark item gets a 64-bit SimHash of its word shingles. In a document, each
window as long as an item is fingerprinted the same way; windows that hold no shingle
of the benchmark can't be similar to an item and are passed over. A multi-index over
eight blocks of the fingerprint returns every item within ``RADIUS`` bits: such a pair
differs by at most ``RADIUS // 8`` bits in one block, and the index holds each block
value's whole neighbourhood. The weighted Jaccard similarity of the shingles (with
their counts) then decides exactly. Of windows just at the least similarity about one in
fifty lies beyond the radius; unchanged passages have distance 0.

Shingles are five words, with A-Z in lower case. Items of fewer words are one shingle of
all their words, and are found wherever these words stand in a row. NULL and empty texts match nothing. Items
with equal texts are reported each; a repeated document is reported once a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.shingles import mix, shingle_hashes, word_hashes
from pitchlake.llm.tables import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
BLOCKS = 8
#: Items whose index is broadcast at once; a larger benchmark takes more passes.
ITEMS_AT_ONCE = 4096
BITS = np.arange(64, dtype=np.uint64)


def signs(shingles: np.ndarray) -> np.ndarray:
    """Each shingle's vote, +1 or -1, on the 64 fingerprint bits."""
    return ((mix(shingles)[:, None] >> BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1, bitorder="little")


class BenchmarkIndex:
    def __init__(self, items: list[tuple[int, str]]):
        #: Number of words -> hash of the words -> positions of the items that consist of them.
        self.short: dict[int, dict[int, list[int]]] = {}
        made = [(i, shingle_hashes(text, SHINGLE_WORDS)) for i, text in items]
        self.items = [(i, *np.unique(s, return_counts=True)) for i, s in made if len(s)]
        sets = [s for _, s in made if len(s)]
        for at, (_, text) in enumerate((i, text) for (i, text), (_, s) in zip(items, made, strict=True) if len(s)):
            if (words := len(word_hashes(text))) < SHINGLE_WORDS:
                self.short.setdefault(words, {}).setdefault(int(shingle_hashes(text, words)[0]), []).append(at)
        self.lengths = np.array([len(s) for s in sets], dtype=np.int64)
        self.prints = np.array([fingerprints(signs(s).sum(axis=0)[None])[0] for s in sets], dtype=np.uint8).reshape(-1, BLOCKS)
        pairs = [(h, n) for s, n in zip(sets, self.lengths, strict=True) for h in np.unique(s)]
        self.shingles = np.unique(np.array([h for h, _ in pairs], dtype=np.uint64))
        self.lengths_at: list[set[int]] = [set() for _ in self.shingles]
        for h, n in pairs:
            self.lengths_at[int(np.searchsorted(self.shingles, h))].add(int(n))
        near = [sum(1 << b for b in some) for k in range(RADIUS // BLOCKS + 1) for some in combinations(range(8), k)]
        # Row: block and value; column: item. True where the item's block is near enough.
        self.near = np.zeros((BLOCKS, 256, len(sets)), dtype=bool)
        for block in range(BLOCKS):
            for flip in near:
                self.near[block, self.prints[:, block] ^ flip, np.arange(len(sets))] = True

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs at most ``RADIUS`` bits apart."""
        candidate = reduce(np.logical_or, (self.near[b, prints[:, b]] for b in range(BLOCKS)))
        window, item = np.nonzero(candidate)
        apart = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1)
        return window[apart <= RADIUS], item[apart <= RADIUS]

    def windows(self, hits: np.ndarray, at: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each item length: first shingles of the windows that hold a benchmark shingle.
        A document shorter than an item is one window."""
        by_length: dict[int, list[int]] = {}
        for place, shingle in zip(hits.tolist(), at.tolist(), strict=True):
            for length in self.lengths_at[shingle]:
                by_length.setdefault(length, []).append(place)
        for length, places in by_length.items():
            size = min(length, n)
            covered = np.zeros(n + 1, dtype=np.int64)
            places = np.array(places)
            np.add.at(covered, np.maximum(places - size + 1, 0), 1)
            np.add.at(covered, places + 1, -1)
            starts = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
            yield size, starts[starts <= n - size]

    def matches(self, text: str) -> dict[int, tuple[float, int, int]]:
        """Item position -> (similarity, first shingle, shingles) of its best window."""
        shingles = shingle_hashes(text, SHINGLE_WORDS)
        if not len(shingles) or not len(self.shingles):
            return {}
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        hits = np.flatnonzero(self.shingles[at] == shingles)
        best = self.short_items(text)
        if not len(hits):
            return best
        for size, starts in self.windows(hits, at[hits], len(shingles)):
            for some in np.array_split(starts, -(-len(starts) // 4096) or 1):
                if not len(some):
                    continue
                lo = int(some[0])
                sums = np.cumsum(np.vstack([np.zeros(64, np.int32), signs(shingles[lo : int(some[-1]) + size])]), axis=0)
                window, item = self.within_radius(fingerprints(sums[some - lo + size] - sums[some - lo]))
                for w, i in zip(some[window].tolist(), item.tolist(), strict=True):
                    similarity = self.similarity(shingles[w : w + size], i)
                    if similarity >= SIMILARITY and similarity > best.get(i, (0,))[0]:
                        best[i] = (similarity, w, size)
        return best

    def short_items(self, text: str) -> dict[int, tuple[float, int, int]]:
        found = {}
        for words, items in self.short.items():
            runs = shingle_hashes(text, words)
            known = np.fromiter(items, dtype=np.uint64)
            for at in np.flatnonzero(np.isin(runs, known)).tolist():
                for i in items[int(runs[at])]:
                    found.setdefault(i, (1.0, at, words - SHINGLE_WORDS + 1))
        return found

    def similarity(self, window: np.ndarray, item: int) -> float:
        """Weighted Jaccard: shared shingles over all, each as often as it occurs."""
        _, shingles, counts = self.items[item]
        own, own_counts = np.unique(window, return_counts=True)
        at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
        shared = np.minimum(own_counts, np.where(shingles[at] == own, counts[at], 0)).sum()
        return float(shared / (len(window) + counts.sum() - shared))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row for each document and benchmark item it holds: ``doc_id``, ``item_id``, ``similarity``,
    and the best window's ``first_word`` and ``n_words``."""
    items = benchmark.select(F.col(f"`{item}`").alias("i"), F.col(f"`{item_text}`").alias("t")).dropna()
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    rows = docs.select(F.col(f"`{key}`").alias("k"), F.col(f"`{text}`").alias("t")).where("t is not null")
    found = []
    for step in range(passes):
        own = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(passes)) == step).orderBy("i", "t").collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r["i"], r["t"]) for r in own])

        def leaks(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = BenchmarkIndex(shared.value)
            for batch in batches:
                yield pd.DataFrame(
                    [
                        (k, index.items[i][0], similarity, first, size + SHINGLE_WORDS - 1)
                        for k, t in zip(batch["k"], batch["t"], strict=True)
                        for i, (similarity, first, size) in index.matches(t).items()
                    ],
                    columns=["doc_id", "item_id", "similarity", "first_word", "n_words"],
                )

        schema = f"doc_id {docs.schema[key].dataType.simpleString()}, item_id {benchmark.schema[item].dataType.simpleString()}"
        found.append(rows.mapInPandas(leaks, f"{schema}, similarity double, first_word int, n_words int"))
    return reduce(DataFrame.unionAll, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, in their own columns. Rows that share a key with a
    leaking one go too; rows without a key are kept, as a leak can't be traced to them."""
    # Stored, its size is known, and texts are not shuffled for a few keys.
    leaking = stored(find_leaks(docs, benchmark, key, text).select(F.col("doc_id").alias(key)).distinct(), "leaking")
    return docs.join(leaking, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
