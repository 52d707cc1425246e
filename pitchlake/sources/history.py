"""What all deliveries of a season file say, not only the latest: every match's versions with
their time of validity, and an inventory of the fields that matches were delivered with."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.sources.season_documents import elements, is_object, matches_from_documents, with_document

VERSION_COLUMNS = {
    "round": "round", "home": "clubs.home", "away": "clubs.away", "date": "date", "hour": "hour", "stadium": "stadium",
    "home_goals": "goals.home", "away_goals": "goals.away", "home_coach": "coach.home", "away_coach": "coach.away",
}


def match_version_history(season_files: DataFrame) -> DataFrame:
    """One row per version of a match and unbroken run of deliveries that hold it.

    A version is valid from the landing of the run's first delivery until its path's next
    delivery that no longer holds it (NULL if there is none), so the rows that are valid at
    any time are the matches of the delivery that was current then. Only small rows for each
    delivery are needed to number them; matches are grouped with their equals alone."""
    usable = with_document(season_files, "file_path", "landed_at").where("doc is not null").select("file_path", "landed_at").distinct()
    in_path = Window.partitionBy("file_path").orderBy("landed_at")
    numbered = usable.select("*", F.row_number().over(in_path).alias("delivery"), F.lead("landed_at").over(in_path).alias("next_landed"))
    rows = matches_from_documents(season_files, source_file="file_path", ingested="landed_at").select(
        F.col("_source_file").alias("file_path"), F.col("_ingestion_date").alias("landed_at"),
        *[F.col(source).alias(name) for name, source in VERSION_COLUMNS.items()],
    )
    version = ["file_path", *VERSION_COLUMNS]
    # Copies of a delivery, and equal matches in one, share a rank and so a run.
    rank = F.dense_rank().over(Window.partitionBy(*version).orderBy("delivery"))
    runs = rows.join(numbered, ["file_path", "landed_at"]).withColumn("run", F.col("delivery") - rank)
    return runs.groupBy(*version, "run").agg(
        F.min("landed_at").alias("valid_from"), F.max_by("next_landed", "delivery").alias("valid_to")
    ).drop("run")


def kind_of(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    return {dict: "object", list: "array", str: "string"}.get(type(value), "number")


def count_fields(match: dict, found: Counter[tuple[str, str]]) -> None:
    """Counts every value inside a match by its path and kind."""
    inside = [(name, value) for name, value in match.items()]
    while inside:
        path, value = inside.pop()
        found[path, kind_of(value)] += 1
        if isinstance(value, dict):
            inside += [(f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            inside += [(f"{path}[]", v) for v in value]


def feed_field_profile(season_files: DataFrame) -> DataFrame:
    """For every field path and kind of value: how often, in how many files and when it was delivered.

    Paths join member names by ``.`` and have ``[]`` for the elements of an array. Spark
    parses the documents and deals out their matches; a task counts a match's fields and
    passes on one row for each field and delivery of a batch."""
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (file_path, landed_at), matches in batch.groupby(["file_path", "landed_at"])["match"]:
                found: Counter[tuple[str, str]] = Counter()
                for match in matches:
                    count_fields(json.loads(match), found)
                yield pd.DataFrame(
                    [(file_path, landed_at, path, kind, n) for (path, kind), n in found.items()],
                    columns=["file_path", "landed_at", "path", "kind", "n"],
                )

    delivery = ["file_path", "landed_at"]
    values = with_document(season_files, *delivery).select(*delivery, F.explode(F.map_values("doc")).alias("value"))
    matches = values.select(*delivery, F.explode(elements(F.col("value"))).alias("match")).where(is_object(F.col("match")))
    counted = matches.select(*delivery, F.to_json("match").alias("match")).mapInPandas(
        profile, "file_path string, landed_at timestamp, path string, kind string, n long"
    )
    # A delivery that landed in several copies counts once: its copies are equal, so their sum is a multiple.
    copies = season_files.groupBy(*delivery).agg(F.count("*").alias("copies"))
    per_delivery = counted.groupBy(*delivery, "path", "kind").agg(F.sum("n").alias("n")).join(copies, delivery)
    return per_delivery.groupBy("path", "kind").agg(
        F.sum(F.expr("n div copies")).alias("value_count"), F.count_distinct("file_path").alias("files"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
    )
