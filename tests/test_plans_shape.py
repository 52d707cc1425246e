"""Physical plan checks: no Python evaluation in the default jobs, one Bronze scan per
fact, and only the needed columns read."""

from functools import partial

import pytest

from pitchlake import jobs

NO_PYTHON = [
    jobs.fact_match_job, jobs.fact_goal_job, jobs.fact_card_job, jobs.fact_stat_job, jobs.standings_job,
    jobs.scorer_ranking_job, jobs.goals_by_interval_job, jobs.normalized_standings_job, jobs.club_name_variants_job,
    jobs.validate_season_files_job, jobs.bronze_merge_deliveries_job, partial(jobs.protected_matches_job, salt="made-up-salt"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NO_PYTHON, ids=[getattr(j, "func", j).__name__ for j in NO_PYTHON])
def test_no_python_in_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("job", [jobs.fact_match_job, jobs.fact_goal_job, jobs.fact_card_job, jobs.fact_stat_job])
def test_one_scan_per_fact(spark, small_dir, job):
    assert _plan(job(spark, small_dir)).count("FileScan parquet") == 1


def test_standings_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.standings_job(spark, small_dir))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    for unused in ("coach", "formation", "cards", "stats", "goalsPlayer", "note", "date"):
        assert unused not in schema


def test_a_merge_moves_no_stored_rows(spark, small_dir):
    plan = _plan(jobs.bronze_merge_deliveries_job(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
