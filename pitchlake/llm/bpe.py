"""Byte-level BPE encoding and decoding with a segment tree over adjacent pairs.

Each leaf holds the merge rank of the pair that starts at its symbol, and each inner
node the smallest of its children, so the top names the leftmost pair of lowest rank.
A merge changes at most three leaves and the nodes above them, and encoding ends when
the top holds no mergeable pair. A piece of any length takes O(n log n) steps. Short
pieces, which are nearly all, are merged side by side in numpy.

The vocabulary file is read on the driver and broadcast. A NULL text counts as
empty and has no ids. Equal texts always get equal ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import limit_batches

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies split a text before merging.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Only here does a cut before a space separate white space that forms one piece.
SPACE_INSIDE = re.compile(rf"[{SPACE}] [{SPACE}]|[{SPACE}] \Z")
FAN_OUT_BITS = 4
FAN_OUT = 1 << FAN_OUT_BITS
NO_PAIR = 1 << 62
POSITION_BITS = 32
POSITION = (1 << POSITION_BITS) - 1
#: Pieces of fewer bytes are merged side by side, longer ones by themselves.
SHORT_BITS = 6
PIECES_AT_ONCE = 1 << 11
#: Characters of the texts that are split at the same time, and chunks whose ids a worker remembers.
CHARACTERS_AT_ONCE = 1 << 18
CHUNKS_KEPT = 1 << 19


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of a tokenizer file (its JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, characters = spec["model"]["vocab"], byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.byte_ids = [vocab[c] for c in characters]
        # For each left symbol, the shifted rank of its pair with a right one. The last place is for symbol -1.
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        self.merged: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[vocab[left]].setdefault(vocab[right], rank << POSITION_BITS)
            self.merged.append(vocab[left + right])
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.side_by_side = SideBySide(self)

    def encode_piece(self, piece: bytes) -> list[int]:
        ranks, merged = self.ranks, self.merged
        # Symbol -1 closes the ring of neighbours; no pair holds it.
        symbols = [self.byte_ids[b] for b in piece] + [-1]
        n = len(symbols)
        leaves = [ranks[a].get(b, NO_PAIR) | i for i, (a, b) in enumerate(pairwise(symbols))] + [NO_PAIR]
        levels = [leaves]
        while len(levels[-1]) > FAN_OUT:
            below = levels[-1]
            levels.append([min(below[i : i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
        top, after, before = levels[-1], list(range(1, n + 1)), [n - 1, *range(n - 1)]
        while (least := min(top)) < NO_PAIR:
            i = least & POSITION
            gone, prev = after[i], before[i]
            symbols[i] = new = merged[least >> POSITION_BITS]
            after[i] = following = after[gone]
            before[following] = i
            symbols[gone], leaves[gone] = -1, NO_PAIR
            leaves[i] = ranks[new].get(symbols[following], NO_PAIR) | i
            leaves[prev] = ranks[symbols[prev]].get(new, NO_PAIR) | prev
            if top is not leaves:
                nodes = {prev, i, gone}
                for below, level in pairwise(levels):
                    nodes = {node >> FAN_OUT_BITS for node in nodes}
                    for node in nodes:
                        level[node] = min(below[node << FAN_OUT_BITS : (node + 1) << FAN_OUT_BITS])
        return [s for s in symbols if s >= 0]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, as bytes."""
        split = [PIECES.findall(c) for c in chunks]
        pieces = [p.encode("utf-8", "surrogatepass") for p in chain.from_iterable(split)]
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        width_bits = np.frexp(lengths)[1]
        found = []
        for bits in np.unique(width_bits[width_bits <= SHORT_BITS]):
            every = np.flatnonzero(width_bits == bits)
            for at in np.array_split(every, -(-len(every) // PIECES_AT_ONCE)):
                found.append((at, *self.side_by_side.encode([pieces[i] for i in at.tolist()], lengths[at], int(bits))))
        for i in np.flatnonzero(width_bits > SHORT_BITS):
            ids = np.array(self.encode_piece(pieces[i]), dtype=np.intc)
            found.append((np.array([i]), ids, np.array([len(ids)])))
        counts = np.zeros(len(pieces) + 1, dtype=np.int64)
        for at, _, n in found:
            counts[at + 1] = n
        starts = np.cumsum(counts)
        out = np.empty(starts[-1], dtype=np.intc)
        for at, ids, n in found:
            out[np.repeat(starts[at] - np.cumsum(n) + n, n) + np.arange(len(ids))] = ids
        ends = (starts[np.cumsum([0, *map(len, split)])] * out.itemsize).tolist()
        return list(map(out.tobytes().__getitem__, map(slice, ends, ends[1:])))

    def chunks(self, text: str) -> list[str]:
        """Cuts a text where pieces begin: before its spaces, so that what stands between two of them
        needs to be merged only once, and around special tokens."""
        if self.split_special is not None and self.split_special.search(text):
            parts = self.split_special.split(text)
            return [c for p in parts for c in ([p] if p in self.special else self.plain_chunks(p))]
        return self.plain_chunks(text)

    def plain_chunks(self, text: str) -> list[str]:
        if SPACE_INSIDE.search(text):
            return PIECES.findall(text)
        first, *others = text.split(" ")
        return [first, *[" " + c for c in others]]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for some in groups(texts):
            if len(self.known) >= CHUNKS_KEPT:
                self.known.clear()
            self.known |= {token: np.intc(i).tobytes() for token, i in self.special.items()}
            split = [self.chunks(t) for t in some]
            new = list(set().union(*split).difference(self.known))
            self.known.update(zip(new, self.encode_chunks(new), strict=True))
            for chunks in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), dtype=np.intc)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


class SideBySide:
    """Merges many short pieces in the same numpy steps.

    Every piece has a row: its symbols, and a binary segment tree whose leaf ``i`` holds the rank of the
    pair that starts at symbol ``i``. In each step all rows apply the pair that their root names."""

    def __init__(self, codec: BytePairCodec):
        self.byte_ids = np.array(codec.byte_ids, dtype=np.int64)
        self.merged = np.array(codec.merged, dtype=np.int64)
        self.no_symbol = len(codec.ranks)
        self.no_pair = len(self.merged) << SHORT_BITS
        pairs = [(left * (self.no_symbol + 1) + right, rank >> POSITION_BITS << SHORT_BITS)
                 for left, row in enumerate(codec.ranks) for right, rank in row.items()]
        # Open addressing with few taken slots: most look-ups end at the first.
        self.slots = 1 << (8 * len(pairs) + 1).bit_length()
        self.keys = np.full(self.slots, -1, dtype=np.int64)
        self.values = np.full(self.slots, self.no_pair, dtype=np.int64)
        for key, value in pairs:
            slot = int(self.slot(np.int64(key)))
            while self.keys[slot] >= 0:
                slot = (slot + 1) % self.slots
            self.keys[slot], self.values[slot] = key, value
        every = np.append(self.byte_ids, self.no_symbol)
        self.byte_pairs = self.pair_ranks(np.repeat(every, 257), np.tile(every, 257))

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys ^ keys >> 15) * 0x9E3779B1 >> 12 & self.slots - 1

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Shifted merge ranks; ``no_pair`` for pairs that don't merge."""
        keys = left * (self.no_symbol + 1) + right
        slots = self.slot(keys)
        there = self.keys[slots]
        while len(on := np.flatnonzero((there != keys) & (there >= 0))):
            slots[on] = (slots[on] + 1) % self.slots
            there[on] = self.keys[slots[on]]
        return self.values[slots]

    def encode(self, pieces: list[bytes], lengths: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and how many each has. Pieces have fewer
        than ``2 ** bits`` bytes: the last symbol of a row is none and closes the ring of neighbours."""
        n, width = len(pieces), 1 << bits
        text = np.full((n, width), 256)
        text[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        symbols = np.append(self.byte_ids, self.no_symbol)[text]
        tree = np.full((n, 2 * width), self.no_pair)
        tree[:, width:-1] = self.byte_pairs[text[:, :-1] * 257 + text[:, 1:]] | np.arange(width - 1)
        for level in reversed(range(bits)):
            first = 1 << level
            tree[:, first : 2 * first] = np.minimum(tree[:, 2 * first : 4 * first : 2], tree[:, 2 * first + 1 : 4 * first : 2])
        after = np.tile(np.roll(np.arange(width), -1), (n, 1))
        before = np.tile(np.roll(np.arange(width), 1), (n, 1))
        flat, nodes, after, before = symbols.reshape(-1), tree.reshape(-1), after.reshape(-1), before.reshape(-1)
        rows = np.arange(n)
        while True:
            least = nodes[rows * 2 * width + 1]
            rows, least = rows[least < self.no_pair], least[least < self.no_pair]
            if not len(rows):
                kept = symbols != self.no_symbol
                return symbols[kept].astype(np.intc), kept.sum(axis=1)
            row, i, new = rows * width, least & (1 << SHORT_BITS) - 1, self.merged[least >> SHORT_BITS]
            gone, prev = after[row + i], before[row + i]
            following = after[row + gone]
            flat[row + i], flat[row + gone] = new, self.no_symbol
            after[row + i], before[row + following] = following, i
            root = 2 * row
            nodes[root + width + gone] = self.no_pair
            nodes[root + width + i] = self.pair_ranks(new, flat[row + following]) | i
            nodes[root + width + prev] = self.pair_ranks(flat[row + prev], new) | prev
            changed = np.stack([prev, i, gone]) + width
            for _ in range(bits):
                changed >>= 1
                below = root + 2 * changed
                nodes[root + changed] = np.minimum(nodes[below], nodes[below + 1])


def groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """Lists of texts that together have some ``CHARACTERS_AT_ONCE``."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= CHARACTERS_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


@lru_cache(2)
def codec(tokenizer_json: str) -> BytePairCodec:
    """One codec for each vocabulary and worker process, so that tasks share what it remembers."""
    return BytePairCodec(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds (or replaces) an array of token ids."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        own = codec(shared.value)
        return pd.Series(list(own.encode(t or "" for t in texts)), dtype=object)

    return docs.withColumn(ids, encode(F.col(f"`{text}`")))


def decode_ids(docs: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds (or replaces) the text that the ids stand for; NULL ids count as none."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        own = codec(shared.value)
        return pd.Series([own.decode(() if i is None else i.tolist()) for i in ids], dtype=object)

    return docs.withColumn(text, decode(F.col(f"`{ids}`")))
