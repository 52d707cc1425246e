"""Flat CSV extracts of matches, goals, cards and statistics, put together as one nested row a match.

An extract is a folder with a CSV folder or file for each of ``matches``, ``goals``, ``cards``
and ``stats``, tied together by ``ID``. Texts may hold commas, quotes, line breaks and outer
spaces and come back as they were; only an empty text becomes NULL. (Where a file's lines end
in ``\\r\\n``, so do line breaks inside its texts, and both are read as ``\\n``.) Because a quoted
text can span lines, a file is read by one task: extracts should be written as several files.

The lines of all four files meet in one shuffle on ``ID``. A match's goals, cards and
statistics are sorted by their fields (NULL first) and keep repeats. Lines whose ``ID`` is
missing or has no match belong to no match and are left out; a match without an ``ID`` has
empty lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ID = "ID"
MATCHES = "season bigint, round bigint, date string, hour string, home string, away string," \
    " home_goals string, away_goals string, stadium string, note string"
# The files whose lines become lists of a match.
LISTS = {
    "goals": "side string, player string, minute string",
    "cards": "side string, color string, player string, minute string",
    "stats": "side string, stat string, value string",
}
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_extract(spark: SparkSession, folder: str, name: str, columns: str) -> DataFrame:
    """One file of an extract with its declared columns after ``ID``; a file with other columns fails."""
    schema = StructType([StructField(ID, StringType()), *StructType.fromDDL(columns)])
    lines = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST").csv(os.path.join(folder, name))
    return lines.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == StringType() else F.col(f.name) for f in schema])


def matches_from_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of ``matches``, with its goals, cards and statistics as sorted lists."""
    def lines(name: str, columns: str) -> DataFrame:
        read = read_extract(spark, folder, name, columns)
        return read.select(ID, F.struct(*read.columns[1:]).alias(name))

    parts = lines("matches", MATCHES)
    # Matches without an ID must not meet in one group.
    parts = parts.withColumn("alone", F.when(F.col(ID).isNull(), F.monotonically_increasing_id()))
    for name, columns in LISTS.items():
        parts = parts.unionByName(lines(name, columns).where(F.col(ID).isNotNull()), allowMissingColumns=True)
    together = parts.groupBy(ID, "alone").agg(
        F.collect_list("matches").alias("matches"), *[F.sort_array(F.collect_list(name)).alias(name) for name in LISTS]
    )
    return together.select(F.explode("matches").alias("match"), *LISTS).select("match.*", *LISTS)
