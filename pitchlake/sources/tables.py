"""Stored tables: load input tables by name, and read or replace layer tables.

Layer tables live under one data root as ``<root>/<layer>/<table>``. Parquet is the
default format. Replacing a Parquet table writes a new version folder beside the
older ones, and readers take the newest version whose write has finished. A failed
write therefore leaves the last good table in place, and a plan may read a table that
it replaces. Older versions stay until the owner of the store removes them, or until
:class:`pitchlake.sources.versions.VersionedTable` does for those it wrote. With
``fmt="delta"``, where Delta Lake is installed, its own log does the same.

A partitioned table can also have some partitions replaced. The new version then holds only
the new files and a list of all partition folders it is made of, most of them in older versions.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchlake import schemas

DEFAULT_FORMAT = "parquet"
# A season document has up to about half a megabyte.
DOCUMENTS_PER_TASK = 64


def input_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def bronze_matches_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Bronze matches, read with the declared Bronze schema."""
    return spark.read.schema(schemas.BRONZE).parquet(os.path.join(tables_dir, "match_records.parquet"))


def season_files_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed deliveries, spread over the cluster when the scan has fewer splits than cores.

    Every row is a whole season document whose parsing dominates the cost, so
    when a few large files arrive as fewer splits than there are cores, a
    round-robin repartition (moving only those rows) lets all cores parse.
    """
    files = spark.read.schema(schemas.SEASON_FILES).parquet(os.path.join(tables_dir, "season_files.parquet"))
    return spread(files, DOCUMENTS_PER_TASK)


def spread(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition round-robin if the input has fewer partitions than there are cores: to one for
    each core, or to more if these would get more than ``rows_per_task`` rows."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(max(cores, -(-df.count() // rows_per_task)))
    return df


def stored_run_log(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """The run log as text, or None if none was ever written."""
    try:
        return spark.read.schema(schemas.RUN_LOG_TEXT).parquet(os.path.join(tables_dir, "audit_records.parquet"))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def run_log_text_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log as text; an empty typed table if none was ever written."""
    log = stored_run_log(spark, tables_dir)
    return spark.createDataFrame([], schemas.RUN_LOG_TEXT) if log is None else log


def layer_path(root: str, layer: str, table: str) -> str:
    return os.path.join(root, layer, table)


PARTS = "_parts"
DONE = "_SUCCESS"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path class and the file system that holds ``path``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    return hadoop.Path, hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())


def _new_version() -> str:
    return f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, path: str) -> str:
    """The folder with the newest complete version of the Parquet table at ``path``.

    A table without versions is read from ``path`` itself. If no version was ever
    completed, the returned folder does not exist, as for a table never written.
    """
    versions = version_folders(spark, path)
    return next(complete_versions(spark, versions), os.path.join(path, "version=none") if versions else path)


def version_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders of all versions, newest first, whether their write has finished or not."""
    Path, fs = _file_system(spark, path)
    found = fs.globStatus(Path(path, "version=*")) or []
    return sorted((status.getPath().toString() for status in found), reverse=True)


def complete_versions(spark: SparkSession, versions: list[str]) -> Iterator[str]:
    for version in versions:
        Path, fs = _file_system(spark, version)
        if fs.exists(Path(version, DONE)):
            yield version


def partition_folders(spark: SparkSession, version: str) -> dict[str, str]:
    """A version's partitions (``column=value``) and their folders, relative to the table."""
    Path, fs = _file_system(spark, version)
    listed = Path(version, PARTS)
    if fs.exists(listed):
        stream = fs.open(listed)
        try:
            return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
    return _own_partitions(spark, version)


def _own_partitions(spark: SparkSession, version: str) -> dict[str, str]:
    Path, fs = _file_system(spark, version)
    names = [status.getPath().getName() for status in fs.listStatus(Path(version)) if status.isDirectory()]
    return {name: f"{os.path.basename(version)}/{name}" for name in names if "=" in name}


def table_exists(spark: SparkSession, path: str) -> bool:
    Path, fs = _file_system(spark, path)
    return fs.exists(Path(current_version(spark, path)))


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, schema: StructType | None = None) -> DataFrame:
    """The current rows of the table at ``path``. A table that has had partitions replaced needs its ``schema``."""
    if fmt != "parquet":
        return spark.read.format(fmt).load(path)
    return read_version(spark, path, current_version(spark, path), schema)


def read_version(spark: SparkSession, path: str, version: str, schema: StructType | None = None) -> DataFrame:
    """The rows that the Parquet table at ``path`` had in the version whose folder is ``version``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    Path, fs = _file_system(spark, path)
    if not fs.exists(Path(version, PARTS)):
        return reader.parquet(version)
    if schema is None:
        raise ValueError(f"the table at {path} is made of partitions of several versions: pass its schema")
    folders = partition_folders(spark, version).values()
    if not folders:
        return spark.createDataFrame([], schema)
    # One scan over all folders; below the table's own folder their names also hold the version.
    return reader.option("basePath", path).parquet(*[os.path.join(path, f) for f in folders]).select(*schema.fieldNames())


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _by_partition(df: DataFrame, columns: list[str], gather: bool) -> DataFrame:
    """The rows as they are to be written to a table that is partitioned by ``columns``.

    Gathered by partition, the number of files follows the size of the partitions; adaptive execution
    splits the large ones. Otherwise each task writes its own rows, up to one file a partition. It keeps
    64 files open instead of sorting its rows, unless the session has a setting of its own."""
    if gather:
        return df.hint("rebalance", *columns)
    if df.sparkSession.conf.get(OPEN_FILES, None) is None:
        df.sparkSession.conf.set(OPEN_FILES, 64)
    return df


def replace_table(
    df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None, gather: bool = True, **options
) -> str:
    """Replace the rows and schema of the table at ``path``; until the write has finished, readers see the old ones.
    Returns the folder written to.

    Rows of a partitioned table are gathered by partition first. Pass ``gather=False`` for rows that
    come from large stored files: their tasks are few, and moving them costs far more than some more files."""
    if partition_by:
        df = _by_partition(df, partition_by, gather)
    writer = df.write.format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt != "parquet":
        writer.mode("overwrite").option("overwriteSchema", "replaceWhere" not in options).save(path)
        return path
    version = os.path.join(path, _new_version())
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(version)
    return version


def replace_partitions(
    df: DataFrame, path: str, column: str, values: list, fmt: str = DEFAULT_FORMAT, gather: bool = True
) -> str:
    """Replace the rows whose ``column``, which the table is partitioned by, is one of ``values`` by ``df``.

    ``df`` must hold no other values. Values that it lacks vanish. Files of other partitions are
    neither read nor written; until the write has finished, readers see the old rows.
    ``gather`` is that of :func:`replace_table`. Returns the folder written to."""
    if fmt != "parquet":
        listed = ", ".join(str(int(v)) for v in values)
        return replace_table(df, path, fmt, replaceWhere=f"{column} IN ({listed})" if values else "false")
    spark = df.sparkSession
    replaced = {f"{column}={value}" for value in values}
    kept = {name: folder for name, folder in partition_folders(spark, current_version(spark, path)).items() if name not in replaced}
    version = os.path.join(path, _new_version())
    writer = _by_partition(df, [column], gather).write.partitionBy(column)
    # The version counts as complete once its list of partitions is written too.
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(version)
    Path, fs = _file_system(spark, path)
    for name, text in ((PARTS, json.dumps(kept | _own_partitions(spark, version))), (DONE, "")):
        stream = fs.create(Path(version, name))
        stream.write(bytearray(text.encode()))
        stream.close()
    return version


def scan_layer_table(spark: SparkSession, root: str, layer: str, table: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Load a stored table by layer and name."""
    return read_table(spark, layer_path(root, layer, table), fmt)


def overwrite_layer_table(
    df: DataFrame, root: str, layer: str, table: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None
) -> str:
    """Replace a table's rows and schema, so reruns never accumulate rows."""
    path = layer_path(root, layer, table)
    replace_table(df, path, fmt, partition_by)
    return path
