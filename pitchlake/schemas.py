"""Declared schemas of the stored tables.

Bronze is declared rather than inferred: a list that happens to be empty in
every input file would otherwise be inferred as ``array<string>`` and the
Silver field accesses on its elements would fail. Nested struct fields are in
alphabetical order, as JSON schema inference produces them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _pair(t) -> StructType:
    return StructType([StructField("away", t), StructField("home", t)])


CARD = StructType(
    [
        StructField("number", StringType()),
        StructField("player", StringType()),
        StructField("position", StringType()),
        StructField("time", StringType()),
    ]
)
CARD_COLOURS = StructType(
    [StructField("red", ArrayType(CARD)), StructField("yellow", ArrayType(CARD))]
)
SCORER = StructType(
    [StructField("gols", ArrayType(StringType())), StructField("player", StringType())]
)
STAT = StructType(
    [
        StructField("away", StringType()),
        StructField("home", StringType()),
        StructField("stat", StringType()),
    ]
)

OTHER_FIELD = StructType([StructField("name", StringType()), StructField("value", StringType())])

# One stored Bronze row per match line as ingested.
BRONZE = StructType(
    [
        StructField("season", LongType()),
        StructField("round", LongType()),
        StructField("cards", _pair(CARD_COLOURS)),
        StructField("clubs", _pair(StringType())),
        StructField("coach", _pair(StringType())),
        StructField("date", StringType()),
        StructField("formation", _pair(StringType())),
        StructField("goals", _pair(StringType())),
        StructField("goalsPlayer", _pair(ArrayType(SCORER))),
        StructField("hour", StringType()),
        StructField("note", StringType()),
        StructField("stadium", StringType()),
        StructField("stats", ArrayType(STAT)),
        StructField("_source_file", StringType()),
        StructField("_ingestion_date", TimestampType()),
        # Fields of the match that have no column here, by name, with their JSON text.
        StructField("other_fields", ArrayType(OTHER_FIELD)),
    ]
)

# League tables as stored, with their lineage.
STANDINGS = StructType(
    [
        StructField("season", LongType()),
        StructField("rank", IntegerType()),
        StructField("club", StringType()),
        *[
            StructField(name, LongType())
            for name in ("points", "games", "wins", "draws", "losses", "goals_for", "goals_against", "goal_diff")
        ],
        StructField("points_pct", DoubleType()),
        StructField("_stage", StringType()),
        StructField("_processed_date", TimestampType()),
    ]
)

# Raw season documents as landed: one row per delivery.
SEASON_FILES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

# The run log as its JSON Lines are written: times are local ISO text.
RUN_LOG_TEXT = StructType(
    [
        StructField("execution_id", StringType()),
        StructField("stage", StringType()),
        StructField("task_name", StringType()),
        StructField("start_time", StringType()),
        StructField("end_time", StringType()),
        StructField("status", StringType()),
        StructField("records_processed", LongType()),
        StructField("source_path", StringType()),
        StructField("target_path", StringType()),
        StructField("message", StringType()),
        StructField("_log_time", StringType()),
    ]
)

# The run log as listed to users: times parsed to timestamps without zone.
RUN_LOG = StructType(
    [
        StructField("execution_id", StringType()),
        StructField("stage", StringType()),
        StructField("task_name", StringType()),
        StructField("start_time", TimestampNTZType()),
        StructField("end_time", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("records_processed", LongType()),
        StructField("source_path", StringType()),
        StructField("target_path", StringType()),
        StructField("message", StringType()),
        StructField("log_time", TimestampNTZType()),
    ]
)

# Pipeline stages in run order.
STAGES = ("bronze", "silver", "gold", "security")
