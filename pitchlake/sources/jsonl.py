"""JSON Lines: chunked writing and scanning with an optional declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_ROWS_PER_FILE = 500

# Timestamps are written and read with microseconds (Spark's default keeps milliseconds).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_jsonl_chunks(df: DataFrame, path: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE, compression: str = "gzip") -> None:
    """Replace ``path`` with UTF-8 JSON Lines files of at most ``rows_per_file`` rows each.

    The text repeats every field name in every row, so the files are compressed unless ``compression`` is ``none``."""
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .option("encoding", "UTF-8")
        .option("compression", compression)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def scan_jsonl(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON Lines files (a folder or a glob); the schema is inferred unless given."""
    reader = spark.read.option("multiLine", False).option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def jsonl_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Rows per JSON Lines file under ``path``, counted from the files themselves."""
    from pyspark.sql import functions as F

    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"))
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
