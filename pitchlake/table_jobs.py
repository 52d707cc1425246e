"""Jobs that build one layer table, store it and return the stored rows.

Each takes the folder with the input tables and, optionally, the root folder of the
store that holds the table; without one, a new store is made under the session's
checkpoint folder. The table is replaced, rows and schema; its lineage columns are
stored with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake import jobs
from pitchlake.operators.silver import stamp_lineage
from pitchlake.plans.refresh import LayerStore
from pitchlake.session import fresh_store_root
from pitchlake.sources.csv_extracts import matches_from_extracts


def replaced(rows: DataFrame, layer: str, table: str, store_root: str | None = None) -> DataFrame:
    """The columns of ``rows`` as the layer table holds them after it was replaced."""
    spark = rows.sparkSession
    store = LayerStore(spark, store_root or fresh_store_root(spark, table))
    stamped = layer == "security" or "_stage" in rows.columns
    store.write(rows if stamped else stamp_lineage(rows, f"{layer}_{table}"), layer, table)
    return store.read(layer, table).select(*rows.columns)


def store_csv_extracts(spark: SparkSession, extracts_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores the matches of a folder of flat CSV files as nested rows."""
    return replaced(matches_from_extracts(spark, extracts_dir), "bronze", "csv_matches", store_root)


def store_fact_match(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores one typed row per match."""
    return replaced(jobs.fact_match_job(spark, tables_dir), "silver", "fact_match", store_root)


def store_fact_goal(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores one row per goal."""
    return replaced(jobs.fact_goal_job(spark, tables_dir), "silver", "fact_goal", store_root)


def store_fact_card(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores one row per card shown."""
    return replaced(jobs.fact_card_job(spark, tables_dir), "silver", "fact_card", store_root)


def store_fact_stat(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores one row per match statistic."""
    return replaced(jobs.fact_stat_job(spark, tables_dir), "silver", "fact_stat", store_root)


def store_dim_club(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores the clubs."""
    return replaced(jobs.dim_club_job(spark, tables_dir), "silver", "dim_club", store_root)


def store_dim_stadium(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores the stadiums."""
    return replaced(jobs.dim_stadium_job(spark, tables_dir), "silver", "dim_stadium", store_root)


def store_dim_player(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores the players of each club."""
    return replaced(jobs.dim_player_job(spark, tables_dir), "silver", "dim_player", store_root)


def store_standings(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores the league table of every season."""
    return replaced(jobs.standings_job(spark, tables_dir), "gold", "standings", store_root)


def store_home_away_record(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores each club's record at home and away."""
    return replaced(jobs.home_away_record_job(spark, tables_dir), "gold", "home_away_record", store_root)


def store_scorer_ranking(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores the all-time scorer ranking."""
    return replaced(jobs.scorer_ranking_job(spark, tables_dir), "gold", "scorer_ranking", store_root)


def store_goal_trend(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores goals per season."""
    return replaced(jobs.goal_trend_job(spark, tables_dir), "gold", "goal_trend", store_root)


def store_stat_averages(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores mean match statistics."""
    return replaced(jobs.stat_averages_job(spark, tables_dir), "gold", "stat_averages", store_root)


def store_cards_by_club(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores cards per season and club."""
    return replaced(jobs.cards_by_club_job(spark, tables_dir), "gold", "cards_by_club", store_root)


def store_coach_record(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores each coach's record per season and club."""
    return replaced(jobs.coach_record_job(spark, tables_dir), "gold", "coach_record", store_root)


def store_goals_by_interval(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Stores goals per fifteen-minute interval."""
    return replaced(jobs.goals_by_interval_job(spark, tables_dir), "gold", "goals_by_interval", store_root)


def store_protected_players(spark: SparkSession, tables_dir: str, salt: str, store_root: str | None = None) -> DataFrame:
    """Stores the masked players."""
    return replaced(jobs.protected_players_job(spark, tables_dir, salt), "security", "protected_players", store_root)


def store_protected_matches(spark: SparkSession, tables_dir: str, salt: str, store_root: str | None = None) -> DataFrame:
    """Stores the masked matches."""
    return replaced(jobs.protected_matches_job(spark, tables_dir, salt), "security", "protected_matches", store_root)
