"""The incident stream against incidents read off the whole run log in order."""

import os
import random
from itertools import groupby

import pytest

from pitchlake import jobs, schemas
from pitchlake.sources.tables import run_log_text_table
from pitchlake.streaming.incidents import logged_so_far, stage_incidents, start_incident_stream


def _incidents(records):
    """By definition, from tuples in the order of the run log's columns."""
    out = []
    rows = sorted(
        ((r.stage, r._log_time.ljust(26, "0") if "." in r._log_time else r._log_time + ".000000", r.execution_id, r.status, r.message is not None, r.message or "") for r in set(records)),
    )
    for stage, of_stage in groupby(rows, key=lambda r: r[0]):
        runs = [(status, list(same)) for status, same in groupby(of_stage, key=lambda r: r[3])]
        for i, (status, same) in enumerate(runs):
            if status == "FAILED":
                first, closed = same[0], runs[i + 1][1][0][1] if i + 1 < len(runs) else None
                out.append((stage, first[1], first[2], first[5] if first[4] else None, len(same), len({r[2] for r in same}), closed))
    return sorted(out, key=str)


def _rows(df):
    def text(t):
        return t and t.isoformat(timespec="microseconds")

    return sorted(((r[0], text(r[1]), *r[2:6], text(r[6])) for r in df.collect()), key=str)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_incidents_of_the_whole_log(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert _rows(jobs.stage_incidents_job(spark, tables_dir)) == _incidents(run_log_text_table(spark, tables_dir).collect())


def test_a_log_of_several_files(spark, mid_dir, scratch):
    log = run_log_text_table(spark, mid_dir)
    log.repartition(3).write.parquet(os.path.join(scratch, "audit_records.parquet"))
    assert _rows(jobs.stage_incidents_job(spark, scratch)) == _incidents(log.collect())


def test_order_repeats_and_restarts_change_nothing(spark, scratch):
    draw = random.Random(3)
    # Made-up records of two stages over a few days, many at the same time.
    rows = [
        (f"run{draw.randrange(9)}", draw.choice(["bronze", "gold"]), "t", None, None, draw.choice(["FAILED", "SUCCESS"]), i % 3, None, None,
         draw.choice([None, "", "E: a"]), f"2024-01-0{draw.randrange(1, 6)}T0{draw.randrange(4)}:00:00")
        for i in range(80)
    ]
    whole = spark.createDataFrame(rows, schemas.RUN_LOG_TEXT)
    want = _incidents(whole.collect())
    arriving = rows + rows[::5]
    draw.shuffle(arriving)
    landing, results, checkpoint = (os.path.join(scratch, name) for name in ("landing", "results", "checkpoint"))
    for part in range(3):
        spark.createDataFrame(arriving[part::3], schemas.RUN_LOG_TEXT).coalesce(1).write.mode("append").parquet(landing)
        start_incident_stream(spark, landing, results, checkpoint).awaitTermination()
    assert _rows(stage_incidents(logged_so_far(spark, results))) == want
    alerts = [(r.stage, r.event, r.at) for r in spark.read.parquet(os.path.join(results, "alerts")).collect()]
    assert len(alerts) == len(set(alerts))
    told = {(stage, event, at.isoformat(timespec="microseconds")) for stage, event, at in alerts}
    assert {(i[0], "OPENED", i[1]) for i in want} | {(i[0], "CLOSED", i[6]) for i in want if i[6]} <= told
