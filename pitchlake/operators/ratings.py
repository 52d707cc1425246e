"""Club strength ratings: an Elo replay of every played match in date order.

The replay is sequential by definition: a match's update depends on both
clubs' ratings after all their earlier matches. Matches of clubs that never
meet, directly or through other clubs, do not influence each other, so the
club graph is split into connected components (min-label propagation with
DataFrame joins) and each component is replayed by its own task with
``applyInPandas``. A component's replay holds only five narrow columns per
match; within a component the replay cannot be split further without
changing the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import non_blank
from pitchlake.session import checkpoint_root

# Elo parameters: every club starts at 1500 and a match moves ratings by at
# most K points; a 400-point gap means 10:1 expected odds.
START_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0

RATINGS_SCHEMA = "club string, rating double, games bigint, last_date date"
_ORDER = ["match_date", "match_id", "home", "away", "home_score", "away_score"]


def played_matches(matches: DataFrame) -> DataFrame:
    """Distinct fact_match rows with both scores, a date and non-blank club names."""
    cols = ["match_id", "match_date", "home", "away", "home_score", "away_score"]
    return (
        matches.where(
            F.col("home_score").isNotNull()
            & F.col("away_score").isNotNull()
            & F.col("match_date").isNotNull()
            & non_blank(F.col("home"))
            & non_blank(F.col("away"))
        )
        .drop("_stage", "_processed_date")
        .distinct()
        .select(*cols)
    )


def club_components(pairs: DataFrame) -> DataFrame:
    """(club, component) for every club of the (home, away) pairs.

    Min-label propagation with pointer jumping: each round a club takes the
    smallest label among itself and its opponents, then the label of its
    label, which roughly halves the remaining distance per round. Labels stay
    club names of the same component and only decrease, so the fixpoint is
    the smallest club name of each component. Labels are checkpointed each
    round to keep the plan short.
    """
    checkpoint_root(pairs.sparkSession)
    edges = pairs.select(F.col("home").alias("a"), F.col("away").alias("b"))
    edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = edges.checkpoint(eager=True)
    labels = edges.select(F.col("a").alias("club")).distinct().withColumn("component", F.col("club"))
    labels = labels.checkpoint(eager=True)
    while True:
        offered = edges.join(labels.withColumnRenamed("club", "b"), "b").select(
            F.col("a").alias("club"), F.col("component").alias("offer")
        )
        best = offered.groupBy("club").agg(F.min("offer").alias("offer"))
        stepped = labels.join(best, "club", "left").select(
            "club", F.least("component", F.coalesce("offer", "component")).alias("component")
        )
        pointers = stepped.select(F.col("club").alias("component"), F.col("component").alias("via"))
        updated = (
            stepped.join(pointers, "component", "left")
            .select("club", F.least("component", F.coalesce("via", "component")).alias("component"))
            .checkpoint(eager=True)
        )
        changed = updated.join(labels.withColumnRenamed("component", "old"), "club").where(
            F.col("component") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            return labels


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """Elo replay of one component's matches, in order."""
    pdf = pdf.sort_values(_ORDER, kind="mergesort")
    ratings: dict[str, float] = {}
    games: dict[str, int] = {}
    last: dict[str, object] = {}
    homes = pdf["home"].to_numpy()
    aways = pdf["away"].to_numpy()
    hs = pdf["home_score"].to_numpy()
    as_ = pdf["away_score"].to_numpy()
    dates = pdf["match_date"].to_numpy()
    for h, a, x, y, d in zip(homes, aways, hs, as_, dates):
        rh = ratings.get(h, START_RATING)
        ra = ratings.get(a, START_RATING)
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / SCALE))
        score = 1.0 if x > y else (0.5 if x == y else 0.0)
        delta = K_FACTOR * (score - expected)
        ratings[h] = rh + delta
        ratings[a] = ra - delta
        for c in (h, a):
            games[c] = games.get(c, 0) + 1
            last[c] = d
    clubs = list(ratings)
    return pd.DataFrame(
        {
            "club": clubs,
            "rating": np.array([ratings[c] for c in clubs], dtype="float64"),
            "games": np.array([games[c] for c in clubs], dtype="int64"),
            "last_date": [last[c] for c in clubs],
        }
    )


def club_strength_ratings(matches: DataFrame) -> DataFrame:
    """Current Elo rating, games played and last match date per club (raw name)."""
    played = played_matches(matches)
    components = club_components(played.select("home", "away").distinct())
    tagged = played.join(components.withColumnRenamed("club", "home"), "home")
    return tagged.groupBy("component").applyInPandas(_replay, RATINGS_SCHEMA)
