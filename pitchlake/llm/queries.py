"""The text-corpus jobs: each reads its tables from a folder and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import bpe, decontamination, language_id, main_text, pseudonyms, quality_rules, repeated_text, set_join, sharding, token_files
from pitchlake.llm.tables import table
from pitchlake.session import fresh_store_root

SHARDS = 8


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer file's JSON text, read on the driver; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the newest policy keeps it."""
    ledger = quality_rules.with_ledger(table(spark, tables_dir, "documents").select("doc_id", "text"))
    base_failed = ~quality_rules.passes("base")
    return ledger.select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars")],
        base_failed.alias("base_failed"),
        (~base_failed & quality_rules.passes(quality_rules.NEWEST)).alias("kept"),
        F.col("quality.failed").alias("failed_rules"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot; shard sizes differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.assign_shards(docs, SHARDS, tie_breaks=(F.col("text_crc32"), F.col("size")))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize_texts(docs, count="n_values")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    spec = tokenizer_text("byte_bpe_50k.json")
    encoded = bpe.encode_texts(docs, spec).select("doc_id", "ids")
    return bpe.decode_ids(encoded, spec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in bit-packed token files, read back from them."""
    path = fresh_store_root(spark, "token-files")
    docs = table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_text("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and their similarity."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of texts that share at least 90 % of their three-word shingles."""
    return set_join.similarity_classes(table(spark, tables_dir, "documents"), words=3, percent=90)


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses and keeps when strings of 100 bytes that occur earlier are removed."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return repeated_text.remove_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
