"""Silver and Gold jobs against their DuckDB statements, on whole tables."""

import pytest

from pitchlake import jobs
from pitchlake.operators import oracle
from tests.compare import assert_same_rows, duck

CASES = [
    (jobs.fact_match_job, oracle.FACT_MATCH_SQL),
    (jobs.fact_goal_job, oracle.FACT_GOAL_SQL),
    (jobs.fact_card_job, oracle.FACT_CARD_SQL),
    (jobs.fact_stat_job, oracle.FACT_STAT_SQL),
    (jobs.match_sides_job, oracle.MATCH_SIDES_SQL),
    (jobs.dim_club_job, oracle.DIM_CLUB_SQL),
    (jobs.dim_stadium_job, oracle.DIM_STADIUM_SQL),
    (jobs.dim_player_job, oracle.DIM_PLAYER_SQL),
    (jobs.standings_job, oracle.STANDINGS_SQL),
    (jobs.standings_played_only_job, oracle.STANDINGS_PLAYED_ONLY_SQL),
    (jobs.home_away_record_job, oracle.HOME_AWAY_RECORD_SQL),
    (jobs.coach_record_job, oracle.COACH_RECORD_SQL),
    (jobs.scorer_ranking_job, oracle.SCORER_RANKING_SQL),
    (jobs.goal_trend_job, oracle.GOAL_TREND_SQL),
    (jobs.stat_averages_job, oracle.STAT_AVERAGES_SQL),
    (jobs.cards_by_club_job, oracle.CARDS_BY_CLUB_SQL),
    (jobs.goals_by_interval_job, oracle.GOALS_BY_INTERVAL_SQL),
    (jobs.goals_by_interval_folded_job, oracle.GOALS_BY_INTERVAL_FOLDED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_oracle(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir), sql)
