"""Reader-facing reports over the Gold marts: top-k lists, champions, records.

Top-k cuts are expressed as ``orderBy(...).limit(n)``, which Spark plans as a
per-partition top-k followed by a merge of n rows per partition
(``TakeOrderedAndProject``), so no full sort of the input happens. Every
ordering has name tie-breaks so a cut never depends on chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.scoring import points_pct
from pitchlake.functions.text import non_blank
from pitchlake.operators.gold import rank_table, table_aggregates


def top_scorers(ranking: DataFrame, n: int = 10) -> DataFrame:
    """The n scorers with most goals, ties broken by player then club (binary order, NULLs last)."""
    order = [F.col("goals").desc(), F.col("player").asc_nulls_last(), F.col("club").asc_nulls_last()]
    top = ranking.orderBy(*order).limit(n)
    # The window runs over the n rows already cut, never over the whole ranking.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "rank",
        "player",
        "club",
        "goals",
        "matches_scored",
    ).orderBy("position")


def season_champions(table: DataFrame) -> DataFrame:
    """Rank-1 rows of every season's table, newest season first; tied leaders all appear."""
    return (
        table.where(F.col("rank") == 1)
        .select("season", "club", "points", "games", "wins", "goal_diff", "points_pct")
        .orderBy(F.col("season").desc(), F.col("club").asc_nulls_last())
    )


def title_counts(champions: DataFrame) -> DataFrame:
    """Seasons led per club, most first."""
    return (
        champions.groupBy("club")
        .agg(F.count(F.lit(1)).alias("titles"))
        .orderBy(F.col("titles").desc(), F.col("club").asc_nulls_last())
    )


def home_advantage(record: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded share of points per side (HOME, AWAY)."""
    return record.groupBy("side").agg(F.avg("points_pct").alias("avg_points_pct"))


def latest_season_table(table: DataFrame, n: int = 10) -> DataFrame:
    """Top n rows by rank of the highest season present."""
    latest = table.agg(F.max("season").alias("season"))
    # One row by construction, so broadcasting it is always safe.
    rows = table.join(F.broadcast(latest), "season", "left_semi")
    return (
        rows.orderBy(F.col("rank").asc(), F.col("club").asc_nulls_last())
        .limit(n)
        .select("season", "rank", "club", "points", "games", "wins", "draws", "losses", "goal_diff", "points_pct")
    )


def standings_history(table: DataFrame) -> DataFrame:
    """Season, rank, club and points, newest season first, then by rank and club."""
    return table.select("season", "rank", "club", "points").orderBy(
        F.col("season").desc(), F.col("rank").asc(), F.col("club").asc_nulls_last()
    )


def scorer_ranking_by_season(goals: DataFrame) -> DataFrame:
    """Goals per season, player and club with a dense rank inside each season.

    Only the distinct (season, goals) totals are ranked: a season with g goals
    has at most sqrt(2g) distinct totals, so the rank lookup stays small even
    when one season holds a large share of all goals, and it is broadcast
    back instead of sorting every scorer of a season in one task.
    """
    per = goals.groupBy("season", "player", "club").agg(
        F.count(F.lit(1)).alias("goals"), F.count_distinct("match_id").alias("matches_scored")
    )
    totals = per.select("season", "goals").distinct()
    order = Window.partitionBy("season").orderBy(F.col("goals").desc())
    ranks = totals.withColumn("rank", F.dense_rank().over(order).cast("int"))
    return per.join(F.broadcast(ranks), ["season", "goals"]).select(
        "season", "rank", "player", "club", "goals", "matches_scored"
    )


def card_rate_by_club(table: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards per game per season and club (a red weighs three yellows), densely ranked.

    Both inputs hold one row per (season, club); NULL club names are a group
    of their own, so the join key compares NULL-safely.
    """
    t = table.select("season", "club", "games").alias("t")
    c = cards.alias("c")
    joined = t.join(
        c,
        (F.col("t.season") == F.col("c.season")) & F.col("t.club").eqNullSafe(F.col("c.club")),
        "left",
    )
    yellow = F.coalesce(F.col("c.yellow_cards"), F.lit(0)).cast("bigint")
    red = F.coalesce(F.col("c.red_cards"), F.lit(0)).cast("bigint")
    rated = joined.select(
        F.col("t.season").alias("season"),
        F.col("t.club").alias("club"),
        F.col("t.games").alias("games"),
        yellow.alias("yellow_cards"),
        red.alias("red_cards"),
        (yellow + 3 * red).alias("card_points"),
    ).withColumn("cards_per_game", F.round(F.col("card_points") / F.col("games"), 3))
    order = Window.partitionBy("season").orderBy(F.col("cards_per_game").desc())
    return rated.withColumn("rank", F.dense_rank().over(order).cast("int"))


def coach_career_record(sides: DataFrame) -> DataFrame:
    """All-time record per coach (raw text) across seasons and clubs."""
    agg = (
        sides.where(non_blank(F.col("coach")))
        .groupBy("coach")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("points").alias("points"),
            F.count_distinct("club").alias("clubs"),
            F.count_distinct("season").alias("seasons"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )
    return agg.select(
        "coach",
        "games",
        "points",
        points_pct(F.col("points"), F.col("games")).alias("points_pct"),
        "clubs",
        "seasons",
        "first_season",
        "last_season",
    )


def head_to_head(sides: DataFrame) -> DataFrame:
    """All-time results per ordered pair of clubs that met, from the first club's view."""
    agg = (
        sides.where(F.col("club").isNotNull() & F.col("opponent").isNotNull())
        .groupBy("club", "opponent")
        .agg(*table_aggregates())
    )
    return agg.select("club", "opponent", "games", "wins", "draws", "losses", "goals_for", "goals_against")


def formation_record(sides: DataFrame) -> DataFrame:
    """Games, results and share of points per season and formation of the side using it."""
    agg = (
        sides.where(non_blank(F.col("formation")))
        .groupBy("season", "formation")
        .agg(*table_aggregates())
    )
    return agg.select(
        "season",
        "formation",
        "games",
        "wins",
        "draws",
        "losses",
        "points",
        points_pct(F.col("points"), F.col("games")).alias("points_pct"),
    )


def home_advantage_by_season(matches: DataFrame) -> DataFrame:
    """Share of played matches won at home, drawn and won away, and mean goals per side."""
    hs, as_ = F.col("home_score"), F.col("away_score")
    played = matches.where(hs.isNotNull() & as_.isNotNull())
    agg = played.groupBy("season").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(hs > as_).alias("home_wins"),
        F.count_if(hs == as_).alias("draws"),
        F.count_if(hs < as_).alias("away_wins"),
        F.avg(hs).alias("home_avg"),
        F.avg(as_).alias("away_avg"),
    )

    def pct(c: str) -> F.Column:
        return F.round(100 * (F.col(c) / F.col("played")), 2)

    return agg.select(
        "season",
        "played",
        pct("home_wins").alias("home_win_pct"),
        pct("draws").alias("draw_pct"),
        pct("away_wins").alias("away_win_pct"),
        F.round("home_avg", 3).alias("home_goals_avg"),
        F.round("away_avg", 3).alias("away_goals_avg"),
    )


def stadium_usage(matches: DataFrame) -> DataFrame:
    """Matches, distinct home clubs, goals and date range per season and stadium."""
    return (
        matches.where(non_blank(F.col("stadium")))
        .groupBy("season", "stadium")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_distinct("home").alias("home_clubs"),
            F.sum(F.col("home_score") + F.col("away_score")).alias("goals"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )


def title_race(sides: DataFrame) -> DataFrame:
    """Every club's place, points and distance to the leader after every round of every season file.

    ``sides`` keeps ``_source_file``. A club appears from its first match on, also in rounds in
    which it does not play. Rounds count by number, so a postponed match counts in its own round."""
    race = ["season", "_source_file"]
    sums = ["points", "games", "wins", "goals_for", "goals_against"]
    played = sides.groupBy(*race, "round", "club").agg(*table_aggregates()).select(*race, "round", "club", *sums)
    # A row without games for each round of the file from the club's first on, which gets the totals
    # up to that round. NULL goals leave these as they are.
    rounds = played.groupBy(*race).agg(F.collect_set("round").alias("rounds"))
    clubs = played.groupBy(*race, "club").agg(F.min("round").alias("first")).join(rounds, race)
    idle = clubs.select(*race, F.explode(F.filter("rounds", lambda r: r >= F.col("first"))).alias("round"), "club")
    idle = idle.withColumns({name: F.lit(None if name.startswith("goals") else 0).cast("bigint") for name in sums})
    so_far = Window.partitionBy(*race, "club").orderBy("round").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = played.withColumn("idle", F.lit(False)).unionByName(idle.withColumn("idle", F.lit(True)))
    totals = rows.select(*race, "round", "club", "idle", *[F.sum(name).over(so_far).alias(name) for name in sums]).where("idle").drop("idle")
    table = rank_table(totals.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against")), [*race, "round"])
    behind = F.max("points").over(Window.partitionBy(*race, "round")) - F.col("points")
    return table.select(*race, "round", "club", "rank", "points", "games", "goal_diff", behind.alias("points_behind"))
