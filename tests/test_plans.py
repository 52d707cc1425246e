"""Refresh, health check, publishing, stage records and the incremental refresh."""

import json
import os

import pytest

from pitchlake.operators import gold, silver
from pitchlake.plans.refresh import LayerStore, refresh_layers
from pitchlake.plans.runs import RunLog, read_run_log
from pitchlake.operators.runlog import run_history
from pitchlake.sources.tables import bronze_matches_table, season_files_table

CLOCK = {"_processed_date", "protected_at", "source_processed_at", "_stage"}


def _rows(df):
    cols = [c for c in df.columns if c not in CLOCK]
    return sorted(map(lambda r: json.dumps(r, default=str, sort_keys=True), [r.asDict() for r in df.select(*cols).collect()]))


@pytest.fixture(scope="module")
def refreshed(spark, mid_dir):
    import tempfile

    root = tempfile.mkdtemp(prefix="pitchlake-refresh-")
    store = LayerStore(spark, os.path.join(root, "store"))
    log = RunLog(spark, os.path.join(root, "log"))
    bronze = bronze_matches_table(spark, mid_dir)
    files = season_files_table(spark, mid_dir)
    report = {(r.layer, r.table): r.rows for r in refresh_layers(spark, bronze, files, store, log, salt="s").collect()}
    return store, log, report, bronze, files


def test_second_refresh_is_identical(refreshed, spark, scratch):
    store, _, report, bronze, files = refreshed
    again = LayerStore(spark, os.path.join(scratch, "store"))
    report2 = {(r.layer, r.table): r.rows for r in refresh_layers(
        spark, bronze, files, again, RunLog(spark, os.path.join(scratch, "log")), salt="s").collect()}
    assert report2 == report
    for layer, table in [("bronze", "matches"), ("silver", "dim_player"), ("gold", "scorer_ranking"),
                         ("security", "protected_matches")]:
        assert _rows(again.read(layer, table)) == _rows(store.read(layer, table))


def test_failed_stage_is_logged_and_raised(spark, scratch, mid_dir):
    log = RunLog(spark, os.path.join(scratch, "log"))
    with pytest.raises(ZeroDivisionError):
        with log.stage("silver", "transform_silver", "a", "b"):
            1 / 0
    rec = read_run_log(spark, log.log_path).collect()
    assert len(rec) == 1 and rec[0].status == "FAILED" and rec[0].records_processed is None
    assert rec[0].message.startswith("ZeroDivisionError: ")


def test_missing_log_gives_empty_typed_table(spark, scratch):
    df = run_history(read_run_log(spark, os.path.join(scratch, "nothing")))
    assert df.count() == 0 and len(df.columns) == 11


def test_resume_reruns_only_unfinished_stages(spark, scratch, mid_dir, monkeypatch):
    from pitchlake.operators.runlog import resume_failed_runs
    from pitchlake.plans import refresh as refresh_module

    store = LayerStore(spark, os.path.join(scratch, "store"))
    log = RunLog(spark, os.path.join(scratch, "log"), execution_id="run-1")
    bronze = bronze_matches_table(spark, mid_dir)
    files = season_files_table(spark, mid_dir)

    def failing_gold(_store):
        # Made-up failure of the Gold stage for the test.
        raise RuntimeError("gold tables could not be built")

    monkeypatch.setattr(refresh_module, "build_gold", failing_gold)
    with pytest.raises(RuntimeError):
        refresh_layers(spark, bronze, files, store, log, salt="resume-test-salt")
    monkeypatch.undo()
    todo = resume_failed_runs(read_run_log(spark, log.log_path)).collect()
    assert [(r.execution_id, r.resume_stage, r.done_stages) for r in todo] == [("run-1", "gold", 2)]
    assert todo[0].failed_message == "RuntimeError: gold tables could not be built"
    resumed = refresh_layers(spark, bronze, files, store, log, salt="resume-test-salt", start_stage=todo[0].resume_stage)
    assert {r.layer for r in resumed.collect()} == {"gold", "security"}
    assert resume_failed_runs(read_run_log(spark, log.log_path)).count() == 0


def test_one_job_resumes_a_stopped_run(spark, scratch, small_dir, monkeypatch):
    from pitchlake import jobs
    from pitchlake.plans import refresh as refresh_module

    store, log = LayerStore(spark, scratch), RunLog(spark, os.path.join(scratch, "_run_log"), "run-2")
    bronze, files = bronze_matches_table(spark, small_dir), season_files_table(spark, small_dir)

    def failing_gold(_store):
        # Made-up failure of the Gold stage for the test.
        raise RuntimeError("gold tables could not be built")

    monkeypatch.setattr(refresh_module, "build_gold", failing_gold)
    with pytest.raises(RuntimeError):
        refresh_layers(spark, bronze, files, store, log)
    monkeypatch.undo()
    finished = store.read("silver", "fact_match").inputFiles()
    resumed = jobs.resume_refresh_job(spark, small_dir, scratch, "run-2")
    assert {r.layer for r in resumed.collect()} == {"gold"}
    assert store.read("silver", "fact_match").inputFiles() == finished
    records = read_run_log(spark, log.log_path).collect()
    assert {r.execution_id for r in records} == {"run-2"} and len(records) == 4
    assert jobs.resume_refresh_job(spark, small_dir, scratch, "run-2") is None
    assert {r.layer for r in jobs.resume_refresh_job(spark, small_dir, scratch, "run-2", "made-up salt").collect()} == {"security"}
    assert jobs.resume_refresh_job(spark, small_dir, scratch, "run-2", "made-up salt") is None


def test_salt_never_reaches_the_log(spark, scratch):
    log = RunLog(spark, os.path.join(scratch, "log"))
    salt = "made-up-salt-for-the-test"
    with pytest.raises(ValueError):
        with log.stage("security", "build_security_views", "a", "b", secrets=(salt,)):
            raise ValueError(f"could not hash with {salt}")
    message = read_run_log(spark, log.log_path).first().message
    assert salt not in message and message == "ValueError: could not hash with ***"
