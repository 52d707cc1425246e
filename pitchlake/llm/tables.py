"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.session import fresh_store_root


BYTES_PER_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Texts can be long, so Python workers get them in batches of a few MB, unless the session has a limit of its own."""
    if spark.conf.get(BYTES_PER_BATCH, None) is None:
        spark.conf.set(BYTES_PER_BATCH, "4m")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to a new folder under the shared checkpoint folder and read back,
    so that later steps neither recompute them nor depend on one executor's disk."""
    path = fresh_store_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
