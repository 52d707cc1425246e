"""Data-quality reports over Bronze and Silver: feed health, name variants,
score/event mismatches and Silver integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.keys import row_digest
from pitchlake.functions.numbers import space_trimmed_int
from pitchlake.functions.text import is_blank, non_blank, normalize_name
from pitchlake.operators.silver import keyed_matches


def _goal_events(scorers: F.Column) -> F.Column:
    """Number of listed goal minutes under scorers whose name is not blank."""
    kept = F.filter(scorers, lambda s: non_blank(s["player"]))
    counted = F.aggregate(kept, F.lit(0).cast("bigint"), lambda acc, s: acc + F.coalesce(F.size(s["gols"]), F.lit(0)))
    return F.coalesce(counted, F.lit(0).cast("bigint"))


def score_event_mismatches(bronze: DataFrame) -> DataFrame:
    """Matches with both scores whose scorer lists disagree with the score.

    Counted per match row with higher-order functions, so no unnesting and no
    shuffle happens until the final ``distinct``.
    """
    m = keyed_matches(
        bronze,
        space_trimmed_int(F.col("goals.home")).alias("home_score"),
        space_trimmed_int(F.col("goals.away")).alias("away_score"),
        _goal_events(F.col("goalsPlayer.home")).alias("home_goal_events"),
        _goal_events(F.col("goalsPlayer.away")).alias("away_goal_events"),
    )
    hs, as_ = F.col("home_score"), F.col("away_score")
    listed = m.where(
        hs.isNotNull()
        & as_.isNotNull()
        & ((F.col("home_goal_events") != hs) | (F.col("away_goal_events") != as_))
    )
    return listed.select(
        "match_id", "season", "round", "home", "away", "home_score", "away_score",
        "home_goal_events", "away_goal_events",
    ).distinct()


def club_name_variants(bronze: DataFrame) -> DataFrame:
    """Normalized club keys that several raw spellings map to.

    Rows are first reduced to distinct (home, away) pairs with their row
    counts, so normalization runs once per pair and the later shuffles carry
    pairs, not matches. The spellings list of a key holds distinct raw names
    only (a handful per club), never match rows.
    """
    pairs = bronze.groupBy(F.col("clubs.home").alias("home"), F.col("clubs.away").alias("away")).agg(
        F.count(F.lit(1)).alias("n")
    )
    keyed = pairs.select(
        "home", "away", "n",
        normalize_name(F.col("home")).alias("home_key"),
        normalize_name(F.col("away")).alias("away_key"),
    )
    names = (
        keyed.select(F.inline(F.array(
            F.struct(F.col("home").alias("name"), F.col("home_key").alias("normalized")),
            F.struct(F.col("away").alias("name"), F.col("away_key").alias("normalized")),
        )))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    variants = (
        names.where(F.col("normalized").isNotNull() & (F.col("normalized") != ""))
        .groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list("name")).alias("spellings"))
        .where(F.col("variants") >= 2)
    )
    rows = (
        keyed.select("n", F.explode(F.array_distinct(F.array("home_key", "away_key"))).alias("normalized"))
        .where(F.col("normalized").isNotNull())
        .groupBy("normalized")
        .agg(F.sum("n").alias("matches"))
    )
    return variants.join(rows, "normalized").select("normalized", "variants", "spellings", "matches")


def bronze_file_summary(bronze: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, rounds, seasons, unplayed and late rows.

    Late rows are counted from a pre-aggregate per (file, ingestion time), so
    even the largest file never has its rows gathered in one task.
    """
    unplayed = space_trimmed_int(F.col("goals.home")).isNull() | space_trimmed_int(F.col("goals.away")).isNull()
    main = bronze.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("round").alias("rounds"),
        F.min("season").alias("season_min"),
        F.max("season").alias("season_max"),
        F.count_if(unplayed).alias("unplayed"),
        F.min("_ingestion_date").alias("first_ingested"),
        F.max("_ingestion_date").alias("last_ingested"),
    )
    digests = bronze.select("_source_file", row_digest(bronze).alias("digest")).distinct()
    distinct_rows = digests.groupBy("_source_file").agg(F.count(F.lit(1)).alias("distinct_rows"))
    per_time = bronze.groupBy("_source_file", "_ingestion_date").agg(F.count(F.lit(1)).alias("n"))
    late = (
        per_time.join(main.select("_source_file", "first_ingested"), "_source_file")
        .where(F.col("_ingestion_date") > F.col("first_ingested") + F.expr("INTERVAL 1 DAY"))
        .groupBy("_source_file")
        .agg(F.sum("n").alias("late_rows"))
    )
    out = main.join(distinct_rows, "_source_file").join(late, "_source_file", "left")
    return out.select(
        "_source_file", "rows", "distinct_rows", "rounds", "season_min", "season_max", "unplayed",
        "first_ingested", "last_ingested", F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    )


def silver_integrity_report(
    matches: DataFrame, goals: DataFrame, cards: DataFrame, stats: DataFrame
) -> DataFrame:
    """One violation count per check over the Silver star."""
    plain = matches.drop("_stage", "_processed_date")
    ids = plain.select("match_id").distinct()

    def orphans(name: str, events: DataFrame) -> DataFrame:
        return events.select("match_id").join(ids, "match_id", "left_anti").agg(
            F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("violations")
        )

    hs, as_ = F.col("home_score"), F.col("away_score")
    flags = plain.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("match_date").isNull()).alias("null_dates"),
        F.count_if(hs.isNull() | as_.isNull()).alias("null_scores"),
        F.count_if(is_blank(F.col("home")) | is_blank(F.col("away"))).alias("blank_clubs"),
    )
    distinct_count = plain.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    def check(name: str, value: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("check_name"), value.cast("bigint").alias("violations"))

    # Both sides are single-row aggregates, so the cross join pairs one row with one row.
    simple = flags.crossJoin(distinct_count).select(
        F.inline(
            F.array(
                check("duplicate_matches", F.col("rows") - F.col("distinct_rows")),
                check("null_dates", F.col("null_dates")),
                check("null_scores", F.col("null_scores")),
                check("blank_clubs", F.col("blank_clubs")),
            )
        )
    )
    goal_counts = goals.groupBy("match_id").agg(F.count(F.lit(1)).alias("goal_rows"))
    scored = plain.where(hs.isNotNull() & as_.isNotNull()).select("match_id", (hs + as_).alias("total")).distinct()
    mismatch = (
        scored.join(goal_counts, "match_id", "left")
        .where(F.col("total") != F.coalesce(F.col("goal_rows"), F.lit(0)))
        .agg(F.lit("score_goal_mismatch").alias("check_name"), F.count_distinct("match_id").alias("violations"))
    )
    return (
        orphans("orphan_goals", goals)
        .unionByName(orphans("orphan_cards", cards))
        .unionByName(orphans("orphan_stats", stats))
        .unionByName(simple)
        .unionByName(mismatch)
    )
