"""Gold marts: league tables and season aggregates over the Silver star.

All of these are grouped aggregations that Spark plans as a partial
(map-side) aggregate, one shuffle on the grouping keys and a final aggregate,
so the shuffled data is one row per group and partition, not one per match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.minutes import with_minute_interval
from pitchlake.functions.numbers import percent_stripped_number
from pitchlake.functions.scoring import points_pct
from pitchlake.functions.text import non_blank, normalize_name
from pitchlake.operators.silver import AWAY, HOME, RED, YELLOW

STANDINGS_COLUMNS = [
    "season", "rank", "club", "points", "games", "wins", "draws", "losses",
    "goals_for", "goals_against", "goal_diff", "points_pct",
]


def table_aggregates() -> list:
    return [
        F.sum("points").alias("points"),
        F.count(F.lit(1)).alias("games"),
        F.sum("win").cast("bigint").alias("wins"),
        F.sum("draw").cast("bigint").alias("draws"),
        F.sum("loss").cast("bigint").alias("losses"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    ]


def rank_table(totals: DataFrame, partition: str | list[str] = "season") -> DataFrame:
    """Dense rank within each season by points, wins, goal difference and goals
    for, all descending with NULLs last; full ties share a rank without gaps."""
    order = Window.partitionBy(partition).orderBy(
        F.col("points").desc_nulls_last(),
        F.col("wins").desc_nulls_last(),
        F.col("goal_diff").desc_nulls_last(),
        F.col("goals_for").desc_nulls_last(),
    )
    return totals.withColumn("rank", F.dense_rank().over(order).cast("int"))


def _finish_table(totals: DataFrame) -> DataFrame:
    totals = totals.withColumns(
        {
            "goal_diff": F.col("goals_for") - F.col("goals_against"),
            "points_pct": points_pct(F.col("points"), F.col("games")),
        }
    )
    return rank_table(totals).select(*STANDINGS_COLUMNS)


def league_table(sides: DataFrame) -> DataFrame:
    """Per season and club (raw name; NULL and blank are groups of their own)."""
    return _finish_table(sides.groupBy("season", "club").agg(*table_aggregates()))


def standings(sides: DataFrame) -> DataFrame:
    """League table per season; a side with a NULL score is a game with 0 points
    and no win, draw or loss."""
    return league_table(sides)


def standings_played_only(sides: DataFrame) -> DataFrame:
    """League table counting only matches with both scores known."""
    played = sides.where(F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull())
    return league_table(played)


def normalized_standings(sides: DataFrame) -> DataFrame:
    """League table after normalizing club names, so spelling variants count together.

    Points come from the full match; sides whose normalized club is NULL or
    empty are dropped afterwards. Sides are first totalled per (season, raw
    name), so the normalization runs once per raw name and season instead of
    once per match side; the totals are sums and add up exactly.
    """
    raw = sides.groupBy("season", "club").agg(*table_aggregates())
    keyed = raw.withColumn("club", normalize_name(F.col("club"))).where(
        F.col("club").isNotNull() & (F.col("club") != "")
    )
    totals = keyed.groupBy("season", "club").agg(
        *[F.sum(c).alias(c) for c in ("points", "games", "wins", "draws", "losses", "goals_for", "goals_against")]
    )
    return _finish_table(totals)


def home_away_record(sides: DataFrame) -> DataFrame:
    """Points, games and share of points per season, club and side (HOME/AWAY)."""
    agg = sides.groupBy("season", "club", "side").agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("games")
    )
    return agg.select(
        "season", "club", "side", "points", "games", points_pct(F.col("points"), F.col("games")).alias("points_pct")
    )


def coach_record(sides: DataFrame) -> DataFrame:
    """Points, games and share of points per season, club and non-blank coach."""
    agg = (
        sides.where(non_blank(F.col("coach")))
        .groupBy("season", "club", "coach")
        .agg(F.sum("points").alias("points"), F.count(F.lit(1)).alias("games"))
    )
    return agg.select(
        "season", "club", "coach", "points", "games", points_pct(F.col("points"), F.col("games")).alias("points_pct")
    )


def dense_rank_by_goals(per_scorer: DataFrame) -> DataFrame:
    """Global dense rank by goals without moving every row to one partition.

    Only the distinct goal totals are ranked. k distinct totals need at least
    k(k+1)/2 goals in all, so there are at most sqrt(2 * goals) of them: a few
    thousand for a billion goals. That proven bound is what makes the
    broadcast of the rank lookup safe.
    """
    totals = per_scorer.select("goals").distinct()
    ranks = totals.select(
        "goals", F.dense_rank().over(Window.orderBy(F.col("goals").desc())).cast("int").alias("rank")
    )
    return per_scorer.join(F.broadcast(ranks), "goals")


def scorer_ranking(goals: DataFrame) -> DataFrame:
    """All-time goals and distinct matches scored in per (player, club), densely ranked."""
    per_scorer = goals.groupBy("player", "club").agg(
        F.count(F.lit(1)).alias("goals"), F.count_distinct("match_id").alias("matches_scored")
    )
    return dense_rank_by_goals(per_scorer).select("rank", "player", "club", "goals", "matches_scored")


def goal_trend(matches: DataFrame) -> DataFrame:
    """Per season: matches, goals and mean goals from scores, and matches with a winner.

    An unplayed match (NULL score) counts as having a winner, since its draw
    flag is not true.
    """
    both = F.col("home_score") + F.col("away_score")
    return matches.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(both).alias("goals"),
        F.round(F.avg(both), 2).alias("goals_per_match"),
        F.count_if(~F.coalesce(F.col("is_draw"), F.lit(False))).alias("matches_with_winner"),
    )


def stat_averages(stats: DataFrame) -> DataFrame:
    """Mean of each statistic per season and side over the values that are numbers."""
    values = stats.select(
        "season",
        "stat",
        F.inline(
            F.array(
                F.struct(F.lit(HOME).alias("side"), percent_stripped_number(F.col("home_value")).alias("v")),
                F.struct(F.lit(AWAY).alias("side"), percent_stripped_number(F.col("away_value")).alias("v")),
            )
        ),
    ).where(F.col("v").isNotNull())
    return values.groupBy("season", "stat", "side").agg(F.round(F.avg("v"), 2).alias("mean"))


def cards_by_club(cards: DataFrame) -> DataFrame:
    """Yellow and red counts per season and club in one aggregate (no pivot discovery)."""
    return cards.groupBy("season", "club").agg(
        F.count_if(F.col("color") == YELLOW).alias("yellow_cards"),
        F.count_if(F.col("color") == RED).alias("red_cards"),
    )


def goals_by_interval(goals: DataFrame, stoppage: str = "digits") -> DataFrame:
    """Goals per fifteen-minute interval.

    ``stoppage="digits"`` deletes non-digits, so ``45+2'`` reads 452 and is
    dropped; ``stoppage="fold"`` counts ``B+E`` at its base minute B.
    """
    bucketed = with_minute_interval(goals.select("minute"), stoppage=stoppage)
    return (
        bucketed.where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("goals"))
    )
