"""Removal of repeated byte strings across a corpus, exactly, with suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a
document with a smaller key, or before it in the same one. Strings are judged on the
input, may overlap, and never cross documents.

1. Every string of that length is keyed by its anchor, the smallest hash of the grams
   inside it, so equal strings have equal keys wherever they are. Neighbouring strings
   with one anchor travel as one fragment, first as hashes only.
2. A fragment that has occurred before is removed whole. Of an anchor with one fragment,
   nothing else can repeat.
3. The other anchors' distinct fragments are fetched and sorted as suffixes, anchor by
   anchor (``suffix_groups``). Strings that are equal become neighbours, and all but the
   earliest are removed.
4. Anchors with more than ``ANCHOR_BYTES`` of fragments would make one large text. Their
   strings are compared by 128-bit hashes instead, first within a batch and then, in one
   shuffle, with all others.

A NULL text counts as empty. Texts below ``LENGTH`` bytes are kept whole. Rows that
share a key count as one document; rows without a key are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.shingles import BASE, mix
from pitchlake.llm.suffix_groups import SuffixGroups
from pitchlake.llm.tables import stored

LENGTH = 100
GRAM = 24
GRAMS = LENGTH - GRAM + 1
#: Long texts are read in parts that overlap by one byte less than ``LENGTH``.
PART_BITS = 20
ANCHOR_BYTES = 1 << 13
SORTED_AT_ONCE = 1 << 19
GATHERED = 1 << 21


@lru_cache(1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    n = (1 << PART_BITS) + LENGTH
    up, down = np.full(n, BASE, dtype=np.uint64), np.full(n, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def run_hashes(letters: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """A hash of the ``length`` letters from each position on, by doubling."""
    done, out, powered = 0, None, letters
    size = 1
    while True:
        if length & size:
            part = powered[done:]
            n = len(letters) - done - size + 1
            out = part[:n] if out is None else out[:n] * np.uint64(pow(base, size, 1 << 64)) + part[:n]
            done += size
        if size * 2 > length:
            return mix(out)
        powered = powered[:-size] * np.uint64(pow(base, size, 1 << 64)) + powered[size:]
        size *= 2


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    size = 1
    n = len(values) - length + 1
    while size * 2 <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[length - size : length - size + n])


def fragments(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, start and number of strings of each fragment, and whether one of its
    strings may occur in it twice."""
    letters = data.astype(np.uint64) + np.uint64(1)
    place, low = np.arange(len(data) - GRAM + 1, dtype=np.uint64) & np.uint64(255), np.uint64(255)
    grams = run_hashes(letters, GRAM) & ~low
    # The low byte tells the first from the last of equal grams in a window.
    first, last = window_minima(grams | place, GRAMS), window_minima(grams | (low - place), GRAMS)
    anchor = first | low
    start = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
    end = np.append(start[1:], len(anchor))
    twice = np.logical_or.reduceat((first & low) != low - (last & low), start) | (end - start > GRAMS)
    up, down = powers()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * up[: len(letters)], dtype=np.uint64)])
    content = mix((sums[end + LENGTH - 1] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return anchor[start].view(np.int64), content.view(np.int64), start, end - start, twice


def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The fragments of all texts. Those that repeat one of the same batch are settled here: they get an
    anchor of their own, so that a frequent fragment costs one row a batch where it is compared."""
    for batch in batches:
        found = []
        for doc, text in zip(batch["doc"], batch["text"], strict=True):
            data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
            for lo in range(0, len(data) - LENGTH + 1, 1 << PART_BITS):
                anchor, content, start, n, twice = fragments(data[lo : lo + (1 << PART_BITS) + LENGTH - 1])
                found.append((anchor, content, np.full(len(n), doc), start + lo, n, twice))
        if not found:
            continue
        rows = pd.DataFrame(dict(zip(("anchor", "content", "doc", "start", "n", "twice"), map(np.concatenate, zip(*found)))))
        rows = rows.sort_values(["anchor", "content", "doc", "start"], ignore_index=True)
        same = ~rows[["anchor", "content"]].diff().any(axis=1) & (rows.index > 0)
        # Rows that share a key and a start are one fragment: a run is known from the first other place on.
        moved = same & rows[["doc", "start"]].diff().any(axis=1)
        rows["known"] = moved.groupby((~same).cumsum()).cummax().astype(bool)
        own = mix(rows["doc"].to_numpy().astype(np.uint64) * np.uint64(BASE) + rows["start"].to_numpy().astype(np.uint64))
        # Real anchors end in eight ones.
        rows["anchor"] = np.where(rows["known"], (own & ~np.uint64(255)).view(np.int64), rows["anchor"])
        yield rows


def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted fragments."""
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(batch["doc"], batch["text"], batch["wanted"], strict=True):
            data = text.encode("utf-8", "surrogatepass")
            rows += [(w["anchor"], doc, w["start"], data[w["start"] : w["start"] + w["n"] + LENGTH - 1]) for w in wanted]
        yield pd.DataFrame(rows, columns=["anchor", "doc", "start", "piece"])


def hash_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strings of all fragments by their hashes. Those that repeat one of the same batch are settled
    here and travel as runs, so that a frequent string costs one row a batch where it is compared."""
    for batch in batches:
        found = []
        batch = batch.sort_values(["doc", "start"])
        for i, (doc, start, piece) in enumerate(zip(batch["doc"], batch["start"], batch["piece"], strict=True)):
            letters = np.frombuffer(piece, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
            one, two = run_hashes(letters, LENGTH), run_hashes(letters * letters, LENGTH, BASE ^ 0x5A5A5A5A00)
            found.append((one, two, np.full(len(one), doc), start + np.arange(len(one)), np.full(len(one), i)))
        if not found:
            continue
        one, two, doc, start, piece = map(np.concatenate, zip(*found))
        order = np.argsort(one, kind="stable")
        new = np.append(True, (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0))
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        known = np.empty(len(order), dtype=bool)
        # Rows that share a key and a start are one string.
        known[order] = (doc[order] != doc[first]) | (start[order] != start[first])
        at = np.flatnonzero(np.append(True, ~(known[1:] & known[:-1]) | (np.diff(piece) != 0)))
        own = mix(doc[at].astype(np.uint64) * np.uint64(BASE) + start[at].astype(np.uint64))
        yield pd.DataFrame({
            "h1": np.where(known[at], own, one[at]).view(np.int64), "h2": two[at].view(np.int64),
            "doc": doc[at], "start": start[at], "n": np.diff(np.append(at, len(order))), "known": known[at],
        })


def equal_strings(data: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether the strings at two lists of positions are equal, eight bytes at a time."""
    eight = np.concatenate([data, np.zeros(LENGTH, dtype=np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        eight = eight[:-step] | eight[step:] << np.uint64(8 * step)
    left = np.arange(len(one))
    for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        left = left[eight[one[left] + at] == eight[two[left] + at]]
    out = np.zeros(len(one), dtype=bool)
    out[left] = True
    return out


def repeats(pieces: pd.DataFrame) -> pd.DataFrame:
    """The strings of some anchors' fragments that occur earlier, as runs of starts. Rows come longest anchor
    first, and by anchor, document and start."""
    sizes = pieces["piece"].str.len().to_numpy() + 1
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"\0".join([*pieces["piece"], b""]), dtype=np.uint8)
    symbols = data.astype(np.int64) + 2
    last = np.append(pieces["anchor"].to_numpy()[1:] != pieces["anchor"].to_numpy()[:-1], True)
    symbols[ends - 1] = np.where(last, 0, 1)
    order = SuffixGroups(symbols, np.diff(np.concatenate([[0], ends[last]]))).sort()

    piece = np.repeat(np.arange(len(pieces)), sizes)
    offset = np.arange(len(data)) - np.repeat(ends - sizes, sizes)
    strings = order[(offset < np.repeat(sizes - LENGTH, sizes))[order]]
    anchor = np.cumsum(last) - last
    same = equal_strings(data, strings[:-1], strings[1:]) & (anchor[piece[strings[:-1]]] == anchor[piece[strings[1:]]])
    # Rows that share a key and a start are one fragment.
    place = pieces[["anchor", "doc", "start"]].diff().any(axis=1).cumsum().to_numpy()
    when = (place[piece[strings]] << (PART_BITS + 1)) + offset[strings]
    run = np.flatnonzero(np.concatenate([[True], ~same]))
    earliest = np.repeat(np.minimum.reduceat(when, run), np.diff(np.append(run, len(when))))
    gone = np.zeros(len(data) + 1, dtype=np.int8)
    gone[strings[when > earliest]] = 1
    edges = np.flatnonzero(np.diff(gone, prepend=0))
    start, end = edges[::2], edges[1::2]
    return pd.DataFrame(
        {"doc": pieces["doc"].to_numpy()[piece[start]], "start": pieces["start"].to_numpy()[piece[start]] + offset[start], "n": end - start}
    )


def sort_fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorts whole anchors, which arrive one after the other, in batches of similar length."""

    def flush(held: pd.DataFrame) -> Iterator[pd.DataFrame]:
        held = held.assign(size=held["piece"].str.len() + 1)
        held["size"] = held.groupby("anchor")["size"].transform("sum")
        held = held.sort_values(["size", "anchor", "doc", "start"], ascending=[False, True, True, True], ignore_index=True)
        first = held["anchor"].ne(held["anchor"].shift())
        for _, some in held.groupby((held["size"].where(first, 0).cumsum() - 1) // SORTED_AT_ONCE):
            yield repeats(some.reset_index(drop=True))

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["piece"].str.len().sum())
        if size >= GATHERED:
            rows = pd.concat(held)
            open_anchor = rows["anchor"] == rows["anchor"].iloc[-1]
            if not open_anchor.all():
                yield from flush(rows[~open_anchor])
            held = [rows[open_anchor]]
            size = int(held[0]["piece"].str.len().sum())
    if held and len(rows := pd.concat(held)):
        yield from flush(rows)


def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins the strings to spans of bytes and takes them out."""
    for batch in batches:
        rows = []
        for doc, text, strings in zip(batch["doc"], batch["text"], batch["strings"], strict=True):
            data = (text or "").encode("utf-8", "surrogatepass")
            spans: list[list[int]] = []
            for start, end in sorted((s["start"], s["start"] + s["n"] + LENGTH - 1) for s in (() if strings is None else strings)):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            at, kept = 0, []
            for start, end in spans:
                kept.append(data[at:start])
                at = end
            rows.append((doc, len(data), [{"start": s, "end": e} for s, e in spans], b"".join([*kept, data[at:]])))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, the ``removed`` spans of bytes and the ``kept`` bytes of each document."""
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text")).where("doc is not null")
    found = rows.mapInPandas(describe, "anchor long, content long, doc long, start long, n long, twice boolean, known boolean")
    alike, anchored = Window.partitionBy("anchor", "content").orderBy("doc", "start"), Window.partitionBy("anchor")
    judged = (
        found.repartition("anchor")
        .withColumns({"place": F.rank().over(alike), "row": F.row_number().over(alike)})
        .withColumns({"known": F.col("known") | (F.col("place") > 1), "distinct": F.col("row") == 1})
        .withColumns(
            {
                "contents": F.sum(F.col("distinct").cast("int")).over(anchored),
                "bytes": F.sum(F.when(F.col("distinct"), F.col("n") + LENGTH)).over(anchored),
            }
        )
        .where("known or contents > 1 or twice")
        .select("anchor", "doc", "start", "n", "known", (F.col("bytes") > ANCHOR_BYTES).alias("large"))
    )
    judged = stored(judged, "fragments")

    wanted = judged.where("not known").groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "n", "large")).alias("wanted"))
    schema = "anchor long, doc long, start long, piece binary"

    def pieces(large: bool) -> DataFrame:
        own = wanted.select("doc", F.filter("wanted", lambda w: w["large"] == large).alias("wanted")).where("size(wanted) > 0")
        return rows.join(own, "doc").mapInPandas(fetch, schema)

    strings = "doc long, start long, n long"
    # Sorting takes long for its few bytes, so its tasks are not merged by size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_out = pieces(False).repartition(tasks, "anchor").sortWithinPartitions("anchor").mapInPandas(sort_fragments, strings)
    hashed = pieces(True).mapInPandas(hash_strings, "h1 long, h2 long, doc long, start long, n long, known boolean")
    place = F.rank().over(Window.partitionBy("h1", "h2").orderBy("doc", "start"))
    later = hashed.withColumn("place", place).where("known or place > 1").select("doc", "start", "n")
    gone = judged.where("known").select("doc", "start", "n").union(sorted_out).union(later)
    spans = gone.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("strings"))
    return rows.join(spans, "doc", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )
