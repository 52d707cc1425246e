"""Reports, quality checks, cleaning steps, run-log reports and protected tables
against their DuckDB statements, on whole tables."""

from functools import partial

import pytest

from pitchlake import jobs
from pitchlake.operators import oracle
from tests.compare import assert_same_rows, duck

CLOCK_COLUMNS = ("_stage", "_processed_date", "protected_at", "source_processed_at")

CASES = [
    (jobs.top_scorers_job, oracle.TOP_SCORERS_SQL),
    (jobs.season_champions_job, oracle.SEASON_CHAMPIONS_SQL),
    (jobs.title_counts_job, oracle.TITLE_COUNTS_SQL),
    (jobs.home_advantage_job, oracle.HOME_ADVANTAGE_SQL),
    (jobs.latest_season_table_job, oracle.LATEST_SEASON_TABLE_SQL),
    (jobs.standings_history_job, oracle.STANDINGS_HISTORY_SQL),
    (jobs.scorer_ranking_by_season_job, oracle.SCORER_RANKING_BY_SEASON_SQL),
    (jobs.card_rate_by_club_job, oracle.CARD_RATE_BY_CLUB_SQL),
    (jobs.coach_career_record_job, oracle.COACH_CAREER_RECORD_SQL),
    (jobs.head_to_head_job, oracle.HEAD_TO_HEAD_SQL),
    (jobs.formation_record_job, oracle.FORMATION_RECORD_SQL),
    (jobs.home_advantage_by_season_job, oracle.HOME_ADVANTAGE_BY_SEASON_SQL),
    (jobs.stadium_usage_job, oracle.STADIUM_USAGE_SQL),
    (jobs.score_event_mismatches_job, oracle.SCORE_EVENT_MISMATCHES_SQL),
    (jobs.bronze_file_summary_job, oracle.BRONZE_FILE_SUMMARY_SQL),
    (jobs.silver_integrity_report_job, oracle.SILVER_INTEGRITY_REPORT_SQL),
    (jobs.parse_day_first_dates_job, oracle.PARSE_DAY_FIRST_DATES_SQL),
    (jobs.coerce_integer_columns_job, oracle.COERCE_INTEGER_COLUMNS_SQL),
    (jobs.coerce_decimal_columns_job, oracle.COERCE_DECIMAL_COLUMNS_SQL),
    (jobs.run_history_job, oracle.RUN_HISTORY_SQL),
    (jobs.run_summary_job, oracle.RUN_SUMMARY_SQL),
    (jobs.failed_stage_report_job, oracle.FAILED_STAGE_REPORT_SQL),
    (jobs.stage_duration_summary_job, oracle.STAGE_DURATION_SUMMARY_SQL),
    (jobs.resume_failed_runs_job, oracle.RESUME_FAILED_RUNS_SQL),
    (partial(jobs.protected_matches_job, salt=oracle.EXAMPLE_SALT), oracle.PROTECTED_MATCHES_SQL),
    (partial(jobs.protected_players_job, salt=oracle.EXAMPLE_SALT), oracle.PROTECTED_PLAYERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(c[0], "func", c[0]).__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_oracle(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql, ignore=CLOCK_COLUMNS)


def test_leak_check_is_empty(spark, odd_dir):
    assert jobs.protected_name_leak_check_job(spark, odd_dir, "made-up-salt").count() == 0
