"""Token-id files with fixed-width bit packing.

Every id takes the fewest bits that hold the vocabulary, so id ``i`` of a block
starts at bit ``i * bits`` and any range of ids can be read without decoding what is
before it. A block holds the ids of consecutive documents as one bit string, with the
offset of each document. Blocks are rows of Parquet files, which gives atomic writes
and lets a reader pick blocks by shard or document; shards follow document order.

A NULL text counts as empty; every document ends with the end id. Documents with
equal ids (repeated rows) are written once each. A document is never split between
blocks, so a very long one fills a block of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

IDS_IN_BLOCK = 1 << 18
#: Texts that are split into words at the same time.
TEXTS_AT_ONCE = 64
#: Distinct words that go through the library in one call, and that a worker remembers.
WORDS_AT_ONCE = 1 << 12
WORDS_KEPT = 1 << 20
SCHEMA = (
    "shard int, block int, bits int, start_in_shard long, n_ids long,"
    " doc_ids array<long>, doc_starts array<long>, packed binary"
)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Little-endian bit string: id ``i`` at bit ``i * bits``, padded to eight ids."""
    eights = np.zeros((-(-len(ids) // 8), 8), dtype=np.uint32)
    eights.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(eights), bits), dtype=np.uint8)
    for byte in range(bits):
        for k in range(8 * byte // bits, (8 * byte + 7) // bits + 1):
            shift = 8 * byte - k * bits
            column = eights[:, k] >> np.uint32(shift) if shift >= 0 else eights[:, k] << np.uint32(-shift)
            out[:, byte] |= column.astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` up to ``end``, reading only their bytes."""
    first = start * bits >> 3
    data = np.frombuffer(packed, dtype=np.uint8)[first : (end * bits + 7) >> 3]
    data = np.concatenate([data, np.zeros(4, dtype=np.uint8)]).astype(np.uint64)
    bit = np.arange(start, end, dtype=np.int64) * bits - 8 * first
    at = bit >> 3
    word = data[at] | data[at + 1] << np.uint64(8) | data[at + 2] << np.uint64(16) | data[at + 3] << np.uint64(24)
    if bits > 25:
        word |= np.append(data, np.uint64(0))[at + 4] << np.uint64(32)
    return (word >> (bit & 7).astype(np.uint64) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def only_spaces(text: str) -> str:
    for c in "\t\n\v\f\r":
        text = text.replace(c, " ")
    return text


@lru_cache(2)
def text_encoder(tokenizer_json: str) -> tuple[Callable[[list[str]], list[bytes]], int]:
    """Gives the ids of each of a list of texts as bytes, and the vocabulary's size; one for each worker process.

    The tokenizer must treat words between white space alone, as vocabularies that drop white space do."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) >= WORDS_KEPT:
            known.clear()
        split = [only_spaces(t).split(" ") for t in texts]
        new = list(set().union(*split).difference(known))
        for i in range(0, len(new), WORDS_AT_ONCE):
            some = new[i : i + WORDS_AT_ONCE]
            found = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, dtype=np.uint32).tobytes()
            ends = (4 * np.cumsum(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(some)))).tolist()
            known.update(zip(some, map(ids.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode, tokenizer.get_vocab_size()


def encoded(batches: Iterator[pd.DataFrame], encode: Callable[[list[str]], list[bytes]]) -> Iterator[tuple[int, bytes]]:
    """The key and ids of every row."""
    for batch in batches:
        for i in range(0, len(batch), TEXTS_AT_ONCE):
            some = batch.iloc[i : i + TEXTS_AT_ONCE]
            yield from zip(some["key"], encode([t or "" for t in some["text"]]), strict=True)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encodes every text and writes its ids, in ascending order of ``key``, to the new folder ``path``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, vocabulary = text_encoder(shared.value)
        bits = max(vocabulary - 1, end_id, 1).bit_length()
        end = np.array([end_id], dtype=np.uint32)
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        parts: list[np.ndarray] = []
        held = 0

        def row() -> pd.DataFrame:
            lengths = np.array([len(p) for p in parts])
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            packed = pack(np.concatenate(parts), bits)
            return pd.DataFrame([[shard, block, bits, before, held, doc_ids, starts, packed]], columns=[
                "shard", "block", "bits", "start_in_shard", "n_ids", "doc_ids", "doc_starts", "packed"])

        for doc_id, ids in encoded(batches, encode):
            doc_ids.append(doc_id)
            parts.append(np.append(np.frombuffer(ids, dtype=np.uint32), end))
            held += len(parts[-1])
            if held >= IDS_IN_BLOCK:
                yield row()
                block, before, held, doc_ids, parts = block + 1, before + held, 0, [], []
        if parts:
            yield row()

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInPandas(blocks, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ends = np.append(b.doc_starts[1:], b.n_ids)
                ids = unpack(b.packed, b.bits, 0, b.n_ids).astype("<u4")
                sums = [zlib.crc32(ids[lo:hi].tobytes()) for lo, hi in zip(b.doc_starts, ends, strict=True)]
                yield pd.DataFrame({"shard": b.shard, "doc_id": b.doc_ids, "at": b.start_in_shard + b.doc_starts, "n_tokens": ends - b.doc_starts, "ids_crc32": sums})

    blocks = spark.read.schema(SCHEMA).parquet(path)
    # One row for each shard, so this window is small at any input size.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    read = blocks.mapInPandas(documents, "shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
