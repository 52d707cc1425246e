"""Match versions and the field inventory against a plain reading of every delivery."""

import json
from collections import defaultdict
from datetime import datetime

import pytest

from pitchlake import jobs
from pitchlake.sources.history import feed_field_profile, match_version_history
from tests.test_deliveries import _norm_pair, _parse, _python_rows


def _usable(rows):
    """Each path's parsable deliveries in landing order, copies once."""
    out = defaultdict(dict)
    for (path, landed), bodies in rows.items():
        doc = _parse(bodies[0])
        if doc is not None:
            out[path][landed.replace(tzinfo=None)] = doc
    return {path: sorted(docs.items()) for path, docs in out.items()}


def _matches(doc):
    return [(label, m) for label, ms in doc.items() if isinstance(ms, list) for m in ms if isinstance(m, dict)]


def _version(label, m):
    (away, home), (away_goals, home_goals), (away_coach, home_coach) = (_norm_pair(m.get(f)) for f in ("clubs", "goals", "coach"))
    number = int("".join(c if c.isdigit() else " " for c in label).split()[0])
    return (number, home, away, m.get("date"), m.get("hour"), m.get("stadium"), home_goals, away_goals, home_coach, away_coach)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_any_past_state_can_be_restored(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    history = defaultdict(list)
    for r in jobs.match_version_history_job(spark, tables_dir).collect():
        history[r.file_path].append((tuple(r)[1:11], r.valid_from.replace(tzinfo=None), r.valid_to and r.valid_to.replace(tzinfo=None)))
    usable = _usable(_python_rows(tables_dir))
    assert set(history) == {path for path, docs in usable.items() if any(_matches(d) for _, d in docs)}
    for path, docs in usable.items():
        for landed, doc in docs:
            valid = [v for v, since, until in history[path] if since <= landed and (until is None or until > landed)]
            assert len(valid) == len(set(valid)) and set(valid) == {_version(*m) for m in _matches(doc)}


def _files(spark, bodies):
    rows = [("in/liga-2024.json", datetime(2024, 1, day), json.dumps(body)) for day, body in bodies]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, body string")


def test_corrections_and_returns_start_new_rows(spark):
    # Made-up deliveries: a match is corrected, and another one vanishes and returns.
    a, b, fixed = {"date": "1/1/24"}, {"date": "2/1/24"}, {"date": "3/1/24"}
    files = _files(spark, [(1, {"1": [a, b, b]}), (2, {"1": [a]}), (2, {"1": [a]}), (3, {"1": [fixed, b]}), (4, {"meta": 1})])
    got = {(r.date, r.valid_from.day, r.valid_to and r.valid_to.day) for r in match_version_history(files).collect()}
    assert got == {("1/1/24", 1, 3), ("2/1/24", 1, 2), ("2/1/24", 3, 4), ("3/1/24", 3, 4)}


def _walk(value, path):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    if path:
        yield path, kinds.get(type(value), "number")
    inside = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else ()
    for name, v in inside:
        yield from _walk(v, path + name if name == "[]" or not path else f"{path}.{name}")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_field_is_listed(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want = defaultdict(list)
    for path, docs in _usable(_python_rows(tables_dir)).items():
        for landed, doc in docs:
            for _, m in _matches(doc):
                for field in _walk(m, ""):
                    want[field].append((path, landed))
    got = {(r.path, r.kind): tuple(r)[2:4] + tuple(t.replace(tzinfo=None) for t in tuple(r)[4:]) for r in jobs.feed_field_profile_job(spark, tables_dir).collect()}
    assert got == {
        field: (len(seen), len({p for p, _ in seen}), min(t for _, t in seen), max(t for _, t in seen)) for field, seen in want.items()
    }


def test_nested_and_repeated_fields(spark):
    files = _files(spark, [(1, {"1": [{"a": [[1, None], [True]], "b c": {"d": 1.5}}, "no match"], "meta": [3]})])
    got = {(r.path, r.kind): r.value_count for r in feed_field_profile(files.union(files)).collect()}
    assert got == {
        ("a", "array"): 1, ("a[]", "array"): 2, ("a[][]", "number"): 1, ("a[][]", "null"): 1, ("a[][]", "boolean"): 1,
        ("b c", "object"): 1, ("b c.d", "number"): 1,
    }
