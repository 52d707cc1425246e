"""Players' spells at clubs and how coaches' sides play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.keys import distinct_rows
from pitchlake.functions.numbers import decimal_with_comma
from pitchlake.functions.text import non_blank, normalize_name
from pitchlake.operators.silver import fact_card, fact_goal


def player_club_history(bronze: DataFrame) -> DataFrame:
    """The spells of every player at each club, from dated goals and cards.

    Names are normalized. A spell ends when the player appears for another club before
    appearing for this one again. Repeated match rows count once. Appearances are first
    summed up for each player, club and day, so no player has more rows than days."""
    matches = distinct_rows(bronze)
    goals = fact_goal(matches).select("match_id", "match_date", "player", "club", F.lit(1).alias("goals"), F.lit(0).alias("cards"))
    cards = fact_card(matches).select("match_id", "match_date", "player", "club", F.lit(0).alias("goals"), F.lit(1).alias("cards"))
    seen = goals.union(cards).where("match_date is not null").select(
        F.unhex("match_id").alias("match_id"), "match_date", normalize_name(F.col("player")).alias("player"), normalize_name(F.col("club")).alias("club"), "goals", "cards"
    ).where("player <> '' and club <> ''").repartition("player", "club")
    per_match = seen.groupBy("player", "club", "match_date", "match_id").agg(F.sum("goals").alias("goals"), F.sum("cards").alias("cards"))
    days = per_match.groupBy("player", "club", "match_date").agg(
        F.count("*").alias("matches"), F.sum("goals").alias("goals"), F.sum("cards").alias("cards")
    )
    # Days in a row at one club keep the distance between their place among all of the player's
    # days and their place among those at the club.
    day = F.dense_rank().over(Window.partitionBy("player").orderBy("match_date"))
    day_at_club = F.row_number().over(Window.partitionBy("player", "club").orderBy("match_date"))
    spells = days.withColumn("spell", day - day_at_club).groupBy("player", "club", "spell").agg(
        F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date"),
        *[F.sum(c).alias(c) for c in ("matches", "goals", "cards")],
    )
    latest = F.max("last_date").over(Window.partitionBy("player"))
    return spells.drop("spell").withColumn("is_latest", F.col("last_date") == latest)


def coach_playing_style(bronze: DataFrame) -> DataFrame:
    """Mean match statistics of each coach's sides in each formation: their own, their
    opponents', and what was usual in the seasons that the values are from.

    Values that are not numbers are left out. Values are summed up once for each season,
    statistic, coach and formation; the seasons' means follow from these sums."""
    sides = F.array(*[
        F.struct(
            F.col(f"coach.{own}").alias("coach"), F.col(f"formation.{own}").alias("formation"),
            F.col(f"s.{own}").alias("own"), F.col(f"s.{other}").alias("opponent"),
        )
        for own, other in (("home", "away"), ("away", "home"))
    ])
    stats = bronze.select("season", "coach", "formation", F.explode("stats").alias("s")).where(non_blank(F.col("s.stat")))
    values = stats.select("season", F.col("s.stat").alias("stat"), F.inline(sides)).select(
        "season", "stat", "coach", "formation", decimal_with_comma(F.col("own")).alias("own"), decimal_with_comma(F.col("opponent")).alias("opponent")
    )
    sums = values.where("own is not null").groupBy("season", "stat", "coach", "formation").agg(
        F.count("*").alias("n"), F.sum("own").alias("own"), F.count("opponent").alias("n_opponent"), F.sum("opponent").alias("opponent")
    )
    season = Window.partitionBy("season", "stat")
    usual = F.sum("own").over(season) / F.sum("n").over(season)
    known = sums.withColumn("usual", usual * F.col("n")).where(non_blank(F.col("coach")) & non_blank(F.col("formation")))
    return known.groupBy("coach", "formation", "stat").agg(
        F.sum("n").alias("value_count"),
        (F.sum("own") / F.sum("n")).alias("mean_own"),
        F.try_divide(F.sum("opponent"), F.sum("n_opponent")).alias("mean_opponent"),
        (F.sum("usual") / F.sum("n")).alias("season_mean"),
    )
