"""Season documents and deliveries against a plain-Python reading of the same JSON."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pitchlake.sources.season_documents import matches_from_documents
from pitchlake.sources.tables import read_table


def _python_rows(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "season_files.parquet")).to_pylist()
    out = {}
    for r in t:
        out.setdefault((r["file_path"], r["landed_at"]), []).append(r["body"])
    return out


def _parse(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _kind_ok(v, kind):
    return isinstance(v, dict) if kind == "object" else isinstance(v, list)


def _bad(m):
    for f in ("clubs", "goals", "cards", "coach", "formation", "goalsPlayer"):
        if f in m and not isinstance(m[f], dict):
            return True
    gp = m.get("goalsPlayer")
    if isinstance(gp, dict):
        for side in ("home", "away"):
            if side in gp and not isinstance(gp[side], list):
                return True
    if "stats" in m and not isinstance(m["stats"], list):
        return True
    return False


def _norm_pair(v):
    if not isinstance(v, dict):
        return ("", "")
    return tuple(None if v.get(k) is None else str(v.get(k)) for k in ("away", "home"))


# Made-up season document for the test: two rounds, a non-round entry, shapes
# of every kind the feed gets wrong.
GOLDEN = {
    "1": [
        {"clubs": {"home": "Alfa", "away": "Beta"}, "goals": {"home": "2", "away": "1"},
         "date": "13/04/24", "hour": "18:30", "stadium": "Arena Um",
         "coach": {"home": "Ana", "away": "Bo"}, "formation": {"home": "4-4-2", "away": "4-3-3"},
         "goalsPlayer": {"home": [{"player": "Rui", "gols": ["10'", "45+2'"]}],
                         "away": [{"player": "Téo", "gols": ["93'"]}]},
         "cards": {"home": {"yellow": [{"player": "Rui", "position": "FW", "number": "9", "time": "30'"}], "red": []},
                   "away": {"yellow": [], "red": [{"player": "Ivo", "position": "DF", "number": "4", "time": "80'"}]}},
         "stats": [{"home": "60%", "stat": "Possession", "away": "40%"}, {"home": "8", "stat": "Shots", "away": ""}]},
        {"clubs": {"home": "Gama", "away": "Delta"}, "goals": {"home": "0", "away": "0"},
         "date": "14/04/2024", "stadium": "", "coach": "", "cards": "", "goalsPlayer": "", "stats": ""},
    ],
    "2a Rodada": [
        {"clubs": {"home": "Beta", "away": "Gama"}, "goals": {"home": "1", "away": "0"},
         "date": "20/04/24", "stadium": "Arena Dois", "coach": {"home": "Bo", "away": ""},
         "goalsPlayer": {"home": [{"player": "Téo", "gols": ["16'"]}], "away": ""}},
        {"clubs": {"home": "Delta", "away": "Alfa"}, "goals": "", "date": "-", "note": "postponed"},
        "not a match",
    ],
    "meta": "not a round",
}


def test_golden_document(spark):
    from datetime import datetime

    docs = spark.createDataFrame(
        [(json.dumps(GOLDEN), "season-2024.json", datetime(2024, 5, 1))],
        "body string, _source_file string, _ingestion_date timestamp",
    )
    rows = {(r["round"], r.clubs.home): r for r in matches_from_documents(docs).collect()}
    assert len(rows) == 4
    first = rows[(1, "Alfa")]
    assert first.season == 2024 and first.goals.home == "2"
    assert [s.player for s in first.goalsPlayer.home] == ["Rui"]
    assert first.cards.away.red[0].number == "4"
    second = rows[(1, "Gama")]
    assert (second.coach.home, second.coach.away) == ("", "")
    assert second.cards.home is None and second.cards.away is None
    assert second.goalsPlayer.home == [] and second.stats == []
    third = rows[(2, "Beta")]
    assert third.goalsPlayer.away == [] and third.coach.away == ""
    fourth = rows[(2, "Delta")]
    assert (fourth.goals.home, fourth.goals.away) == ("", "") and fourth.note == "postponed"
    assert fourth.stats == [] and fourth.cards.home is None


def test_validate_job_quarantines_malformed(spark, odd_dir):
    import glob

    from pitchlake import jobs
    from pitchlake.session import checkpoint_root

    report = jobs.validate_season_files_job(spark, odd_dir)
    malformed = report.where(F.col("status") == "MALFORMED").count()
    folders = sorted(glob.glob(os.path.join(checkpoint_root(spark), "pitchlake", "validate-*", "quarantine")),
                     key=os.path.getmtime)
    quarantined = read_table(spark, folders[-1])
    assert quarantined.count() == malformed
    assert set(quarantined.columns) >= {"file_path", "landed_at"}
