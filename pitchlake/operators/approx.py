"""Sketch-based season statistics: approximate distinct players and goal-minute quartiles.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so each task keeps a fixed-size sketch per season and only
the sketches are shuffled, whatever the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.minutes import MAX_MINUTE, digits_minute

# Relative standard deviation of the distinct-count sketch. At 1% the error
# stays below the 5% target with a wide margin (5 standard deviations).
DISTINCT_RSD = 0.01

# Quantile summary accuracy: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_players(goals: DataFrame, cards: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per season: estimated distinct player names among scorers and carded players, and exact events."""
    events = goals.select("season", "player").unionByName(cards.select("season", "player"))
    return events.groupBy("season").agg(
        F.approx_count_distinct("player", rsd).cast("double").alias("players_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_goal_minute_quantiles(goals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per season: goals with a readable minute and approximate quartiles of the minute."""
    minutes = goals.select("season", digits_minute(F.col("minute")).alias("m")).where(F.col("m") <= MAX_MINUTE)
    agg = minutes.groupBy("season").agg(
        F.count(F.lit(1)).alias("goals"),
        F.percentile_approx("m", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        "season",
        "goals",
        F.col("q")[0].cast("double").alias("q25"),
        F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"),
    )
