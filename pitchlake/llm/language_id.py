"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text in Spark tasks and sums them per
(language, bucket); the driver gets that fixed-size table only and turns it into a
matrix of log probabilities. Scoring broadcasts the matrix and adds up the rows of
each text's n-grams in numpy.

A NULL text, and one without a letter, is ``und`` with score 0. Without any labelled
text every prediction is ``und``. Texts are scored whole, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
ORDERS = (1, 2, 3)
SLICE = 1 << 20
UNKNOWN = "und"


def code_points(texts: list[str]) -> np.ndarray:
    """The lower-cased texts as code points, each followed by a zero."""
    return np.frombuffer("\0".join([*texts, ""]).lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def grams(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: the n-grams' first positions and buckets. None crosses a zero."""
    solid = codes != 0
    for order in ORDERS:
        n = len(codes) - order + 1
        if n <= 0:
            continue
        h, ok = np.full(n, order * 0x9E3779B1 & 0xFFFFFFFF, dtype=np.uint32), np.ones(n, dtype=bool)
        for i in range(order):
            h = (h ^ codes[i : i + n]) * np.uint32(0x85EBCA6B)
            h ^= h >> np.uint32(13)
            ok &= solid[i : i + n]
        at = np.flatnonzero(ok)
        yield at, (h[at] * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS)


def slices(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(offset, slice) with the overlap that lets each n-gram start in exactly one slice."""
    for lo in range(0, len(codes), SLICE):
        yield lo, codes[lo : lo + SLICE + max(ORDERS) - 1]


def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total = totals.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
            total[BUCKETS] += len(texts)
            for lo, part in slices(code_points(list(texts))):
                for at, bucket in grams(part):
                    total[:BUCKETS] += np.bincount(bucket[at < SLICE], minlength=BUCKETS)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities: a row for each bucket, then one for the languages' shares.
    Rows whose text or language is NULL teach nothing."""
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).dropna()
    counts = (
        rows.mapInPandas(count_grams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    langs = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(langs)))
    for i, name in enumerate(langs):
        own = counts[counts["lang"] == name]
        table[own["bucket"].to_numpy(), i] = own["n"]
    grams_seen = table[:BUCKETS] + 0.5
    table[:BUCKETS] = np.log(grams_seen / grams_seen.sum(axis=0))
    table[BUCKETS] = np.log(table[BUCKETS] / max(1.0, table[BUCKETS].sum())) if langs else 0
    return langs, table.astype(np.float32)


def score_texts(texts: list[str], langs: list[str], table: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its posterior probability."""
    total = np.tile(table[BUCKETS].astype(np.float64), (len(texts), 1))
    codes = code_points(texts)
    doc_of_end = np.flatnonzero(codes == 0)
    for lo, part in slices(codes):
        for at, bucket in grams(part):
            own = at < SLICE
            at, bucket = at[own], bucket[own]
            if not len(at):
                continue
            doc = np.searchsorted(doc_of_end, at + lo)
            first = np.flatnonzero(np.diff(doc, prepend=-1))
            total[doc[first]] += np.add.reduceat(table[bucket], first, axis=0, dtype=np.float64)
    best = total.argmax(axis=1)
    share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return [langs[i] for i in best], share


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``; columns of these names are replaced.
    Only the text is read for a prediction."""
    langs, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": np.zeros(len(texts))})
        known = [i for i, t in enumerate(texts) if langs and t and any(map(str.isalpha, t))]
        if known:
            # A zero character would end a text early.
            names, score = score_texts([texts.iloc[i].replace("\0", " ") for i in known], langs, shared.value)
            out.iloc[known, 0] = names
            out.iloc[known, 1] = np.clip(score, 0, 1)
        return out

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), identify(F.col(f"`{text}`")).alias("guess")
    ).select(*[F.col("row").getField(c).alias(c) for c in kept], "guess.lang_pred", "guess.score")
