"""Exact Jaccard self-join of shingle sets by universe partition and pigeonhole.

Two sets whose similarity reaches the threshold differ in a bounded number ``h`` of
shingles. Hashing cuts the shingle universe into segments, so at most ``h`` segments
of such a pair can differ and one more segment than that must agree. Each set is
indexed by the content of its segments, once for its own size band and once for the
next, as similar sets are at most one band apart.

Allocation spends the guarantee where it costs least, for each size band. Some segments
may be indexed with their one-deletion neighbourhoods: they agree even when they differ by
one shingle, so each saves a segment and leaves more shingles in the others. In return for
spare segments, every set leaves out those of its exact segments that hold fewest shingles.
Both sides rank equal segments alike, so one that both of them index still agrees. The cost
counts index entries and, far more, segments that say next to nothing: unrelated texts
agree in a segment that is empty, or that a deletion empties. So large sets get spare
segments, and one-deletion neighbourhoods go to small sets, whose few segments are large.

Sets that agree in a segment form candidate clusters, found from one edge for each
set and segment, never from all pairs. Inside a cluster, prefix filtering and exact
intersection sizes find the links; sets that are already connected are not compared
again. Equal sets are collapsed first. Passages that many texts share can tie unrelated
texts into a large cluster, so one beyond ``SHINGLES_AT_ONCE`` is first parted by its rare
shingles: similar sets agree in one of the rarest of each. What is still larger is cut into
blocks and each two blocks are compared in a task of their own.

A NULL text, and one without words, has an empty set and is linked with nothing.
Fewer words than a shingle count as one shingle. Keys must be integers; rows without
one are left out, and rows that share a key must hold the same text.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.components import components
from pitchlake.llm.shingles import BASE, mix, shingle_hashes
from pitchlake.llm.tables import stored

SHINGLES_AT_ONCE = 4_000_000
#: Cost of indexing an empty segment, in index entries.
EMPTY_SEGMENT_COST = 50_000


class Partition:
    """Size bands, segments and signatures for a similarity of at least ``percent``."""

    def __init__(self, percent: int):
        self.percent = percent
        self.bands = [1]
        self.allocations: dict[int, tuple[int, int, int]] = {}

    def band(self, size: int) -> int:
        while self.bands[-1] <= size:
            self.bands.append(self.bands[-1] * 100 // self.percent + 1)
        return bisect_right(self.bands, size) - 1

    def allocation(self, band: int) -> tuple[int, int, int]:
        """Segments, how many of them (the first) take one-deletion neighbourhoods, and how many
        exact ones a set leaves out."""
        if band not in self.allocations:
            least, largest = self.bands[band], self.bands[band + 1] - 1
            differ = 2 * largest * (100 - self.percent) // (100 + self.percent)
            choices = [
                (differ + 1 + spare - loose, loose, spare)
                for spare in sorted({-(-differ * i // 12) for i in range(13)})
                for loose in range(min(3, (differ + 1) // 2) + 1)
            ]
            self.allocations[band] = min(choices, key=lambda choice: self.cost(least, *choice))
        return self.allocations[band]

    @staticmethod
    def cost(size: int, segments: int, loose: int, spare: int) -> float:
        """Expected cost of a set's index entries, with shingles falling into segments at random."""
        each = size / segments
        empty = math.exp(-each)
        exact = segments - loose
        mean, spread = exact * empty, math.sqrt(exact * empty * (1 - empty)) + 1e-9
        over = (spare - mean) / spread
        # Empty exact segments beyond those that the set leaves out, by the normal distribution.
        left = spread * (math.exp(-over * over / 2) / math.sqrt(2 * math.pi) - over * math.erfc(over / math.sqrt(2)) / 2)
        return exact - spare + loose * (1 + each) + EMPTY_SEGMENT_COST * (loose * (1 + each) * empty + left)

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """The index entries of a sorted set."""
        own = self.band(len(shingles))
        self.band(self.bands[-1] + 1)
        values = mix(shingles ^ np.uint64(BASE))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        out = []
        for band in (own, own + 1):
            segments, loose, spare = self.allocation(band)
            # Ascending shingles fall into ascending segments.
            of = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            edge = np.searchsorted(of, np.arange(segments + 1, dtype=np.uint64))
            count = np.diff(edge).astype(np.uint64)
            total = sums[edge[1:]] - sums[edge[:-1]]
            name = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
            exact = loose + np.argsort(count[loose:], kind="stable")[spare:]
            total += (count + np.uint64(1)) * name
            out += [mix(total[:loose]), mix(total[exact] + name[exact])]
            for i in range(loose):
                one = slice(i, i + 1)
                out.append(mix(total[one] - values[edge[i] : edge[i + 1]] - name[one]))
        return np.concatenate(out)


def digest(shingles: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums that tell different sets apart."""
    with np.errstate(over="ignore"):
        sums = [mix(shingles + np.uint64(salt)).sum(dtype=np.uint64) for salt in (1, 2)]
    return int(sums[0].view(np.int64)), int(sums[1].view(np.int64))


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the positions of all sets that are linked directly or through others."""
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    frequency = np.bincount(token)
    place = np.empty(len(frequency), dtype=np.int64)
    place[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
    ends = np.cumsum([len(s) for s in sets])
    ranked = [np.sort(part) for part in np.split(place[token], ends[:-1])]
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links, postings, inside = [], defaultdict(list), np.zeros(len(frequency), dtype=bool)
    for i in sorted(range(len(sets)), key=lambda i: len(sets[i])):
        own, n = ranked[i], len(ranked[i])
        # Similar sets share one of their rarest shingles, as too few others are left.
        prefix = own[: n + 1 - -(-n * percent // 100)].tolist()
        inside[own] = True
        for j in {j: None for p in prefix for j in postings[p]}:
            if find(i) != find(j) and len(ranked[j]) * 100 >= percent * n:
                shared = int(np.count_nonzero(inside[ranked[j]]))
                if 100 * shared >= percent * (n + len(ranked[j]) - shared):
                    root[find(i)] = find(j)
                    links.append((i, j))
        inside[own] = False
        for p in prefix:
            postings[p].append(i)
    return links


def rare_candidates(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all similar members of a cluster, but few others.

    Order a cluster's shingles by how many members have them. If two sets are similar, too few
    shingles are left outside the rarest ``n + 1 - n * percent / 100`` of each for these to be
    disjoint. Shingles of a single member connect nothing, but take up these places first."""

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [np.unique(shingle_hashes(t, words)).view(np.int64) for t in batch["text"]]
            repeated = batch[["component", "doc", "n"]].loc[batch.index.repeat([len(m) for m in made])]
            yield repeated.assign(shingle=np.concatenate(made))

    all_of = members.select("component", "doc", "n", "text").mapInPandas(shingles, "component long, doc long, n long, shingle long")
    # All shingles are moved once, to be counted; only those of several members are moved again.
    often = all_of.withColumn("members", F.count("*").over(Window.partitionBy("component", "shingle"))).where("members > 1")
    own = Window.partitionBy("doc")
    places = F.col("n") + 1 - F.ceil(F.col("n") * percent / 100) - (F.col("n") - F.count("*").over(own))
    shared = often.select(
        "component", "shingle", "doc", places.alias("places"), F.row_number().over(own.orderBy("members", "shingle")).alias("place")
    )
    alike = Window.partitionBy("component", "shingle").orderBy("doc")
    edges = shared.where("place <= places").select(F.col("doc").alias("a"), F.first("doc").over(alike).alias("b"))
    return edges.where("a > b").distinct()


def similarity_classes(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, for each document."""
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text")).where("doc is not null")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [np.unique(shingle_hashes(t or "", words)) for t in batch["text"]]
            yield pd.DataFrame(
                [(doc, len(s), *digest(s)) for doc, s in zip(batch["doc"], made, strict=True)], columns=["doc", "n", "d1", "d2"]
            )

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition, seen = Partition(percent), set()
        for batch in batches:
            ids, entries = [], []
            for doc, t in zip(batch["doc"], batch["text"], strict=True):
                shingles = np.unique(shingle_hashes(t or "", words))
                # A task indexes equal sets once; their digests connect them.
                if len(shingles) and (own := digest(shingles)) not in seen:
                    seen.add(own)
                    entries.append(partition.signatures(shingles))
                    ids.append(np.full(len(entries[-1]), doc))
            if ids:
                yield pd.DataFrame({"signature": np.concatenate(entries).view(np.int64), "doc": np.concatenate(ids)})

    sets = stored(rows.mapInPandas(describe, "doc long, n long, d1 long, d2 long").distinct(), "sets")
    same = ["n", "d1", "d2"]
    first = sets.where("n > 0").groupBy(same).agg(F.min("doc").alias("b"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(sets.join(first, same).where("doc > b").select(F.col("doc").alias("a"), "b"), "copies")

    entries = rows.mapInPandas(index, "signature long, doc long")
    alike = Window.partitionBy("signature").orderBy("doc")
    candidates = entries.select(F.col("doc").alias("a"), F.first("doc").over(alike).alias("b")).where("a > b").distinct()
    clusters = stored(components(candidates.union(copies)), "clusters")

    members = clusters.union(clusters.select("component", "component").distinct())
    members = members.join(copies, members["node"] == copies["a"], "left_anti").join(sets, members["node"] == sets["doc"])

    def in_blocks(members: DataFrame) -> DataFrame:
        sizes = members.groupBy("component").agg(F.sum("n").alias("shingles"), F.count("*").alias("sets")).where("sets > 1")
        blocks = F.ceil(F.col("shingles") / SHINGLES_AT_ONCE).cast("int")
        return stored(members.join(sizes, "component").select("doc", "n", "component", blocks.alias("blocks")), "members")

    members = in_blocks(members.select("doc", "n", "component"))
    large = members.where("blocks > 1")
    if not large.isEmpty():
        parts = components(rare_candidates(rows.join(large, "doc"), words, percent))
        parts = parts.union(parts.select("component", "component").distinct()).toDF("doc", "component")
        members = members.where("blocks = 1").union(in_blocks(large.select("doc", "n").join(parts, "doc")))
    members = members.drop("n")
    own, other = F.pmod(F.xxhash64("doc"), "blocks").cast("int"), F.col("other")
    compared = rows.join(members, "doc").withColumn("own", own)
    compared = compared.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    compared = compared.select("component", F.least("own", other).alias("lo"), F.greatest("own", other).alias("hi"), "doc", "text")

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc"].to_numpy()
        links = linked([np.unique(shingle_hashes(t, words)) for t in group["text"]], percent)
        return pd.DataFrame({"a": ids[[i for i, _ in links]], "b": ids[[j for _, j in links]]}, dtype="int64")

    links = compared.groupBy("component", "lo", "hi").applyInPandas(verify, "a long, b long")
    classes = components(links.union(copies))
    return sets.join(classes, sets["doc"] == classes["node"], "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that have a smaller key in their class, in their own columns.
    Rows without a key are kept."""
    classes = similarity_classes(docs, words, percent, key, text)
    later = classes.where("component_id < doc_id").select(F.col("doc_id").alias(key))
    return docs.join(later, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
