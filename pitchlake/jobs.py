"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (``match_records.parquet``, ``season_files.parquet``,
``audit_records.parquet``) and returns the job's result as a DataFrame.

The jobs are thin: they load the inputs and call the DataFrame operators in
:mod:`pitchlake.operators`, :mod:`pitchlake.sources`, :mod:`pitchlake.plans`
and :mod:`pitchlake.streaming`, which is where the work is defined.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.operators import approx, careers, cleaning, gold, privacy, quality, reports, runlog, silver
from pitchlake.session import fresh_store_root
from pitchlake.sources import deliveries
from pitchlake.sources.history import feed_field_profile, match_version_history
from pitchlake.sources.tables import bronze_matches_table, run_log_text_table, season_files_table, stored_run_log


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_matches_table(spark, tables_dir)


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.fact_match(_bronze(spark, tables_dir), stamp=False)


def _sides(spark: SparkSession, tables_dir: str, carry=()) -> DataFrame:
    return silver.match_sides(_matches(spark, tables_dir), carry=carry)


# Silver ---------------------------------------------------------------------


def fact_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per stored match with parsed date and scores, id, winner and draw flag."""
    return silver.fact_match(_bronze(spark, tables_dir))


def fact_goal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed goal minute with its match's id, date and clubs."""
    return silver.fact_goal(_bronze(spark, tables_dir))


def fact_card_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per card shown, with side, colour, player, position, number and minute."""
    return silver.fact_card(_bronze(spark, tables_dir))


def fact_stat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per named match statistic with raw home and away values."""
    return silver.fact_stat(_bronze(spark, tables_dir))


def dim_club_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw club names with ids from the trimmed upper-case name."""
    return silver.dim_club(_matches(spark, tables_dir))


def dim_stadium_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-blank raw stadium names with ids."""
    return silver.dim_stadium(_matches(spark, tables_dir))


def dim_player_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (player, club) pairs among scorers and carded players with ids."""
    bronze = _bronze(spark, tables_dir)
    return silver.dim_player(silver.fact_goal(bronze), silver.fact_card(bronze))


def match_sides_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per match, one per side, with goals, points and result flags."""
    return _sides(spark, tables_dir, carry=("coach",)).select(*silver.MATCH_SIDES_COLUMNS)


# Gold -----------------------------------------------------------------------


def standings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table per season with a dense rank."""
    return gold.standings(_sides(spark, tables_dir))


def standings_played_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table per season over matches with both scores known."""
    return gold.standings_played_only(_sides(spark, tables_dir))


def normalized_standings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table per season with spelling variants of a club counted together."""
    return gold.normalized_standings(_sides(spark, tables_dir))


def home_away_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points, games and share of points per season, club and side."""
    return gold.home_away_record(_sides(spark, tables_dir))


def coach_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points, games and share of points per season, club and coach."""
    return gold.coach_record(_sides(spark, tables_dir, carry=("coach",)))


def scorer_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time goals and matches scored in per player and club, densely ranked."""
    return gold.scorer_ranking(silver.fact_goal(_bronze(spark, tables_dir)))


def goal_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, goals, mean goals and matches with a winner per season."""
    return gold.goal_trend(_matches(spark, tables_dir))


def stat_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each statistic per season and side."""
    return gold.stat_averages(silver.fact_stat(_bronze(spark, tables_dir)))


def cards_by_club_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and red cards per season and club."""
    return gold.cards_by_club(silver.fact_card(_bronze(spark, tables_dir)))


def goals_by_interval_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals per fifteen-minute interval, stoppage notation dropped."""
    return gold.goals_by_interval(silver.fact_goal(_bronze(spark, tables_dir)))


def goals_by_interval_folded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals per fifteen-minute interval, stoppage time at its base minute."""
    return gold.goals_by_interval(silver.fact_goal(_bronze(spark, tables_dir)), stoppage="fold")


# Reports --------------------------------------------------------------------


def _standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.standings(_sides(spark, tables_dir))


def title_race_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every club's place and distance to the leader after every round of each season file."""
    matches = _matches(spark, tables_dir)
    return reports.title_race(silver.match_sides(matches, carry=(), keep=("_source_file",)))


def top_scorers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten all-time top scorers with name tie-breaks."""
    return reports.top_scorers(scorer_ranking_job(spark, tables_dir))


def season_champions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaders of every season's table, newest season first."""
    return reports.season_champions(_standings(spark, tables_dir))


def title_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons each club led the table, most first."""
    return reports.title_counts(season_champions_job(spark, tables_dir))


def home_advantage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean share of points won at home versus away."""
    return reports.home_advantage(home_away_record_job(spark, tables_dir))


def latest_season_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten of the latest season's table."""
    return reports.latest_season_table(_standings(spark, tables_dir))


def standings_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season, rank, club and points of every table, newest season first."""
    return reports.standings_history(_standings(spark, tables_dir))


def scorer_ranking_by_season_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season top-scorer lists with a dense rank inside each season."""
    return reports.scorer_ranking_by_season(silver.fact_goal(_bronze(spark, tables_dir)))


def card_rate_by_club_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards per game per season and club, ranked."""
    bronze = _bronze(spark, tables_dir)
    table = gold.standings(silver.match_sides(silver.fact_match(bronze, stamp=False), carry=()))
    return reports.card_rate_by_club(table, gold.cards_by_club(silver.fact_card(bronze)))


def coach_career_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time record of each coach across seasons and clubs."""
    return reports.coach_career_record(_sides(spark, tables_dir, carry=("coach",)))


def head_to_head_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time results between every pair of clubs that met."""
    return reports.head_to_head(_sides(spark, tables_dir))


def formation_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, results and share of points per season and formation."""
    return reports.formation_record(_sides(spark, tables_dir, carry=("formation",)))


def home_advantage_by_season_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home win, draw and away win shares and mean goals per season."""
    return reports.home_advantage_by_season(_matches(spark, tables_dir))


def stadium_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, home clubs, goals and dates per stadium and season."""
    return reports.stadium_usage(_matches(spark, tables_dir))


# Cleaning steps -------------------------------------------------------------


def parse_day_first_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct match date text with its parsed date."""
    return cleaning.parse_day_first_dates(_bronze(spark, tables_dir))


def standardize_iso_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct match date text rewritten as ISO text."""
    return cleaning.standardize_iso_dates(_bronze(spark, tables_dir))


def normalize_text_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct club, stadium and coach name with its normalized form."""
    return cleaning.normalize_text_columns(_bronze(spark, tables_dir))


def coerce_integer_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct score and shirt number text with its integer."""
    return cleaning.coerce_integer_columns(_bronze(spark, tables_dir))


def coerce_decimal_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct statistic value with its number."""
    return cleaning.coerce_decimal_columns(_bronze(spark, tables_dir))


# Quality --------------------------------------------------------------------


def score_event_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose scorer lists disagree with the final score."""
    return quality.score_event_mismatches(_bronze(spark, tables_dir))


def club_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club names spelled several ways."""
    return quality.club_name_variants(_bronze(spark, tables_dir))


def bronze_file_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed health per source file."""
    return quality.bronze_file_summary(_bronze(spark, tables_dir))


def silver_integrity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One violation count per Silver integrity check."""
    bronze = _bronze(spark, tables_dir)
    return quality.silver_integrity_report(
        silver.fact_match(bronze, stamp=False), silver.fact_goal(bronze), silver.fact_card(bronze), silver.fact_stat(bronze)
    )


# Sketches -------------------------------------------------------------------


def approx_distinct_players_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct scorers and carded players per season."""
    bronze = _bronze(spark, tables_dir)
    return approx.approx_distinct_players(silver.fact_goal(bronze), silver.fact_card(bronze))


def approx_goal_minute_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the goal minute per season."""
    return approx.approx_goal_minute_quantiles(silver.fact_goal(_bronze(spark, tables_dir)))


# Run log --------------------------------------------------------------------


def run_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged stage run with parsed times, oldest first."""
    return runlog.run_history(run_log_text_table(spark, tables_dir))


def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per pipeline run."""
    return runlog.run_summary(run_log_text_table(spark, tables_dir))


def failed_stage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per stage and error type."""
    return runlog.failed_stage_report(run_log_text_table(spark, tables_dir))


def stage_duration_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, failures and duration percentiles per stage."""
    return runlog.stage_duration_summary(run_log_text_table(spark, tables_dir))


def resume_failed_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage to restart from for every unfinished run."""
    return runlog.resume_failed_runs(run_log_text_table(spark, tables_dir))


# Protected tables -----------------------------------------------------------


def _dim_player_stamped(bronze: DataFrame) -> DataFrame:
    return silver.stamp_lineage(silver.dim_player(silver.fact_goal(bronze), silver.fact_card(bronze)), "silver_dim_player")


def protected_players_job(spark: SparkSession, tables_dir: str, salt: str) -> DataFrame:
    """Masked player table with salted tokens."""
    return privacy.protected_players(_dim_player_stamped(_bronze(spark, tables_dir)), salt)


def protected_matches_job(spark: SparkSession, tables_dir: str, salt: str) -> DataFrame:
    """Masked match table with salted club tokens and masked coaches."""
    return privacy.protected_matches(_matches(spark, tables_dir), salt)


def protected_name_leak_check_job(spark: SparkSession, tables_dir: str, salt: str) -> DataFrame:
    """Protected values that equal a full name (empty when masking is right)."""
    bronze = _bronze(spark, tables_dir)
    players = privacy.protected_players(_dim_player_stamped(bronze), salt)
    matches = privacy.protected_matches(silver.fact_match(bronze, stamp=False), salt)
    return privacy.protected_name_leak_check(bronze, players, matches)


# Landed deliveries ----------------------------------------------------------


def validate_season_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse status and contents of every landed delivery; malformed deliveries are
    set aside, with their path and landing time, in a quarantine table."""
    from pitchlake.plans.runs import write_counted

    root = fresh_store_root(spark, "validate")
    # The report is stored once in the checkpoint folder, then both returned and used for the quarantine.
    report = deliveries.validate_season_files(season_files_table(spark, tables_dir)).checkpoint(eager=True)
    write_counted(deliveries.quarantine(report), os.path.join(root, "quarantine"))
    return report


def delivery_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches and rounds of each parsable delivery against the previous one of its path."""
    return deliveries.delivery_growth(season_files_table(spark, tables_dir))


def bronze_merge_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Bronze with every landing path's current delivery applied."""
    return deliveries.merge_deliveries(_bronze(spark, tables_dir), season_files_table(spark, tables_dir))


def match_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each match over all deliveries, with its time of validity."""
    return match_version_history(season_files_table(spark, tables_dir))


def feed_field_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and kind of value in delivered matches, and when it was seen."""
    return feed_field_profile(season_files_table(spark, tables_dir))


# Careers --------------------------------------------------------------------


def player_club_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's spells at each club."""
    return careers.player_club_history(_bronze(spark, tables_dir))


def coach_playing_style_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean match statistics of each coach's sides in each formation beside the season's usual values."""
    return careers.coach_playing_style(_bronze(spark, tables_dir))


def stage_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the run log, writes an alert for each incident that opens or closes, and lists all incidents."""
    from pitchlake.streaming.incidents import logged_so_far, stage_incidents, start_incident_stream

    root = fresh_store_root(spark, "incidents")
    # The log is one file or a folder of them. A stream takes a folder or a pattern, so this is a pattern for its name.
    log = os.path.join(tables_dir, "audit_records.{parquet}")
    query = start_incident_stream(spark, log, root, os.path.join(root, "checkpoint"), files="*")
    query.awaitTermination()
    return stage_incidents(logged_so_far(spark, root))


# Refresh, health, publishing ------------------------------------------------


def _store(spark: SparkSession, purpose: str):
    from pitchlake.plans.refresh import LayerStore
    from pitchlake.plans.runs import RunLog

    root = fresh_store_root(spark, purpose)
    return LayerStore(spark, root), RunLog(spark, os.path.join(root, "_run_log"))


def _refresh(spark: SparkSession, tables_dir: str, purpose: str, salt: str | None):
    from pitchlake.plans.refresh import refresh_layers

    store, log = _store(spark, purpose)
    report = refresh_layers(
        spark,
        _bronze(spark, tables_dir),
        season_files_table(spark, tables_dir),
        store,
        log,
        salt=salt,
        source_path=tables_dir,
    )
    return store, log, report


def refresh_layers_job(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """One full refresh into a fresh store; rows written per table."""
    return _refresh(spark, tables_dir, "refresh", salt)[2]


def resume_refresh_job(
    spark: SparkSession, tables_dir: str, store_root: str, execution_id: str, salt: str | None = None
) -> DataFrame | None:
    """Continues a stopped refresh of the store at ``store_root`` under its own id, from the first
    stage that its run log shows no success for; None if nothing is left to do."""
    from pitchlake.plans.refresh import LayerStore, resume_refresh
    from pitchlake.plans.runs import RunLog

    store, log = LayerStore(spark, store_root), RunLog(spark, os.path.join(store_root, "_run_log"), execution_id)
    return resume_refresh(spark, _bronze(spark, tables_dir), season_files_table(spark, tables_dir), store, log, salt, tables_dir)


def table_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readability and row counts of the sixteen tables after a refresh."""
    from pitchlake.plans.health import table_health

    store, _, _ = _refresh(spark, tables_dir, "health", None)
    return table_health(store)


# Schema that the publishing job registers its tables in.
PUBLISH_SCHEMA = "league"


def publish_tables_job(spark: SparkSession, tables_dir: str, salt: str, schema: str = PUBLISH_SCHEMA) -> DataFrame:
    """Refresh with a salt, then register every table and the run log in the catalog."""
    from pitchlake.plans.publish import publish_tables, validate_name

    validate_name(schema)
    store, _, _ = _refresh(spark, tables_dir, "publish", salt)
    return publish_tables(
        spark, store, schema, run_log=stored_run_log(spark, tables_dir),
        schema_location=os.path.join(store.root, "_catalog", schema),
    )


def stage_run_record_job(spark: SparkSession, tables_dir: str, execution_id: str | None = None) -> DataFrame:
    """Run the Bronze merge as one logged stage and return the record it appended."""
    store, log = _store(spark, "stage")
    if execution_id:
        log.execution_id = execution_id
    with log.stage("bronze", "merge_deliveries", tables_dir, store.path("bronze", "matches")) as result:
        merged = deliveries.merge_deliveries(_bronze(spark, tables_dir), season_files_table(spark, tables_dir))
        result.add("matches", store.write(merged, "bronze", "matches", gather=False))
    return runlog.typed_run_log(log.last_record)


def gold_incremental_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings after applying deliveries, recomputing only the touched seasons."""
    from pitchlake.plans.refresh import incremental_standings

    store, log = _store(spark, "incremental")
    store.write(_bronze(spark, tables_dir), "bronze", "matches", gather=False)
    bronze = store.read("bronze", "matches")
    table = gold.standings(silver.match_sides(silver.fact_match(bronze, stamp=False), carry=()))
    store.write(silver.stamp_lineage(table, "gold_standings"), "gold", "standings")
    return incremental_standings(spark, store, bronze, season_files_table(spark, tables_dir), log)


def expire_table_versions_job(spark: SparkSession, tables_dir: str, keep: int = 2) -> DataFrame:
    """Refreshes stored Bronze month by month, removing old versions; what the remaining ones hold."""
    from pitchlake.plans.monthly import refresh_by_month, version_summary
    from pitchlake.sources.versions import VersionedTable

    store, _ = _store(spark, "monthly")
    table = VersionedTable(spark, store.path("bronze", "matches"), schemas.BRONZE, "season")
    table.replace(_bronze(spark, tables_dir))
    refresh_by_month(table, season_files_table(spark, tables_dir), keep)
    return version_summary(table)


# Ratings and prediction -----------------------------------------------------


def club_strength_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current Elo rating of every club from a date-ordered replay of played matches."""
    from pitchlake.operators.ratings import club_strength_ratings

    return club_strength_ratings(_matches(spark, tables_dir))


def match_outcome_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home win / draw / away win predictions for the latest seasons from a model fitted on earlier ones."""
    from pitchlake.operators.outcome_model import match_outcome_model

    return match_outcome_model(_matches(spark, tables_dir))


# Building blocks as jobs ----------------------------------------------------


def round_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season and round number derived for every round entry of each landing path's current delivery."""
    from pitchlake.sources.season_documents import round_labels

    return round_labels(deliveries.current_deliveries(season_files_table(spark, tables_dir)))


def conform_match_shapes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze-shaped rows, shapes repaired, from each landing path's current delivery."""
    return deliveries.delivered_rows(deliveries.current_deliveries(season_files_table(spark, tables_dir)))


def jsonl_chunks_job(spark: SparkSession, tables_dir: str, rows_per_file: int = 500) -> DataFrame:
    """Export stored Bronze as JSON Lines of at most ``rows_per_file`` rows per file;
    rows per written file, read back from the files."""
    from pitchlake.sources.jsonl import jsonl_file_sizes, write_jsonl_chunks

    path = os.path.join(fresh_store_root(spark, "jsonl"), "matches")
    write_jsonl_chunks(_bronze(spark, tables_dir), path, rows_per_file)
    return jsonl_file_sizes(spark, path)


def scan_jsonl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Bronze written as JSON Lines and scanned back with the declared schema."""
    from pitchlake.schemas import BRONZE
    from pitchlake.sources.jsonl import scan_jsonl, write_jsonl_chunks

    path = os.path.join(fresh_store_root(spark, "jsonl"), "matches")
    write_jsonl_chunks(_bronze(spark, tables_dir), path)
    return scan_jsonl(spark, path, BRONZE)


def layer_table_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Bronze replaced into a layer table and loaded back by layer and name."""
    from pitchlake.sources.tables import overwrite_layer_table, scan_layer_table

    root = fresh_store_root(spark, "layers")
    overwrite_layer_table(_bronze(spark, tables_dir), root, "bronze", "matches")
    return scan_layer_table(spark, root, "bronze", "matches")


def surrogate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match id and the club, stadium and player ids of every stored match."""
    from pitchlake.functions.keys import name_key

    m = silver.keyed_matches(_bronze(spark, tables_dir), "stadium", silver.match_players().alias("players"))
    return m.select(
        "match_id",
        "home",
        name_key(F.col("home")).alias("home_id"),
        "away",
        name_key(F.col("away")).alias("away_id"),
        "stadium",
        name_key(F.col("stadium")).alias("stadium_id"),
        "players",
    )


def stamp_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The club dimension stamped with its stage label and processing time."""
    return silver.stamp_lineage(silver.dim_club(_matches(spark, tables_dir)), "silver_dim_club")


def pseudonymize_columns_job(spark: SparkSession, tables_dir: str, salt: str) -> DataFrame:
    """Every distinct club name with its salted token."""
    from pitchlake.functions.privacy import pseudonymize, with_salt

    clubs = silver.dim_club(_matches(spark, tables_dir)).select("club")
    return with_salt(clubs, salt).select("club", pseudonymize(F.col("club"), F.col("_salt")).alias("club_token"))


def mask_name_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct coach name with its masked form."""
    from pitchlake.functions.privacy import mask_name

    coaches = _sides(spark, tables_dir, carry=("coach",)).select("coach").distinct()
    return coaches.select("coach", mask_name(F.col("coach")).alias("coach_masked"))
