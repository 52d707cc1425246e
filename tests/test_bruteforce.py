"""Queries without a SQL statement, checked against plain-Python versions written
from their rules, on the tables with odd rows."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq

from pitchlake import jobs
from pitchlake.functions.text import normalize_name

NAME_FIELDS = (("clubs.home", "clubs", "home"), ("clubs.away", "clubs", "away"), ("stadium", "stadium", None),
               ("coach.home", "coach", "home"), ("coach.away", "coach", "away"))


def _rows(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "match_records.parquet")).to_pylist()


def _normalized(spark, values):
    """Every value with its normalized form; the rule itself is tested on fixed pairs."""
    df = spark.createDataFrame([(v,) for v in set(values)], "v string")
    return {r.v: r.n for r in df.select("v", normalize_name(df["v"]).alias("n")).collect()}


def _get(row, field, sub):
    v = row[field]
    return v if sub is None else (v or {}).get(sub)


def test_normalize_text_columns(spark, odd_dir):
    values = {(name, _get(r, field, sub)) for r in _rows(odd_dir) for name, field, sub in NAME_FIELDS}
    normal = _normalized(spark, [v for _, v in values])
    want = {(name, v, normal[v]) for name, v in values}
    got = {tuple(r) for r in jobs.normalize_text_columns_job(spark, odd_dir).collect()}
    assert got == want


def test_club_name_variants(spark, odd_dir):
    rows = _rows(odd_dir)
    normal = _normalized(spark, [r["clubs"][side] for r in rows for side in ("home", "away")])
    spellings = defaultdict(set)
    for r in rows:
        for side in ("home", "away"):
            v = r["clubs"][side]
            if v is not None:
                spellings[normal[v]].add(v)
    matches = defaultdict(int)
    for r in rows:
        for key in {normal[r["clubs"]["home"]], normal[r["clubs"]["away"]]}:
            if key is not None:
                matches[key] += 1
    want = {(k, len(v), tuple(sorted(v, key=lambda s: s.encode("utf-8"))), matches[k])
            for k, v in spellings.items() if k not in (None, "") and len(v) >= 2}
    got = {(r.normalized, r.variants, tuple(r.spellings), r.matches)
           for r in jobs.club_name_variants_job(spark, odd_dir).collect()}
    assert got == want


def test_normalized_standings_conserves_games(spark, odd_dir):
    normal = _normalized(spark, [r["clubs"][side] for r in _rows(odd_dir) for side in ("home", "away")])
    raw = jobs.standings_job(spark, odd_dir).groupBy("season").sum("games").collect()
    norm = {r.season: r[1] for r in jobs.normalized_standings_job(spark, odd_dir).groupBy("season").sum("games").collect()}
    dropped = defaultdict(int)
    for r in _rows(odd_dir):
        for side in ("home", "away"):
            if normal[r["clubs"][side]] in (None, ""):
                dropped[r["season"]] += 1
    for r in raw:
        assert norm.get(r.season, 0) == r[1] - dropped[r.season]


def _goal_minutes(tables_dir):
    out = defaultdict(list)
    players = defaultdict(set)
    events = defaultdict(int)
    for r in _rows(tables_dir):
        for side in ("home", "away"):
            for s in (r["goalsPlayer"] or {}).get(side) or []:
                if s["player"] is None or s["player"].strip(" ") == "":
                    continue
                for m in s["gols"] or []:
                    events[r["season"]] += 1
                    players[r["season"]].add(s["player"])
                    digits = "".join(ch for ch in (m or "") if ch.isdigit() and ch.isascii())
                    if digits and int(digits) <= 120:
                        out[r["season"]].append(int(digits))
            side_cards = (r["cards"] or {}).get(side) or {}
            for colour in ("yellow", "red"):
                for c in side_cards.get(colour) or []:
                    if c["player"] is None or c["player"].strip(" ") == "":
                        continue
                    events[r["season"]] += 1
                    players[r["season"]].add(c["player"])
    return out, players, events


def test_approx_distinct_players_within_five_percent(spark, odd_dir):
    _, players, events = _goal_minutes(odd_dir)
    got = {r.season: r for r in jobs.approx_distinct_players_job(spark, odd_dir).collect()}
    assert set(got) == set(players)
    for season, names in players.items():
        assert abs(got[season].players_estimate - len(names)) <= 0.05 * len(names)
        assert got[season].events == events[season]


def test_goal_minute_quartiles_within_rank_error(spark, odd_dir):
    minutes, _, _ = _goal_minutes(odd_dir)
    got = {r.season: r for r in jobs.approx_goal_minute_quantiles_job(spark, odd_dir).collect()}
    assert set(got) == set(minutes)
    for season, values in minutes.items():
        values.sort()
        n = len(values)
        assert got[season].goals == n
        for q, v in ((0.25, got[season].q25), (0.5, got[season].q50), (0.75, got[season].q75)):
            exact = values[math.ceil(q * n) - 1]
            at_most = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            # v is a season minute whose rank range covers the exact rank within 1% of the goals.
            assert v in values
            assert below - 0.01 * n <= math.ceil(q * n) <= at_most + 0.01 * n
            assert abs(v - exact) <= 1 or below <= math.ceil(q * n) <= at_most


def test_table_laws(spark, odd_dir):
    from pyspark.sql import functions as F

    played = jobs.standings_played_only_job(spark, odd_dir)
    per_season = played.groupBy("season").agg(
        F.sum("wins").alias("w"), F.sum("losses").alias("l"),
        F.sum("goals_for").alias("gf"), F.sum("goals_against").alias("ga"),
    ).collect()
    assert all(r.w == r.l and r.gf == r.ga for r in per_season)
    assert played.where(F.col("games") != F.col("wins") + F.col("draws") + F.col("losses")).count() == 0
    table = jobs.standings_job(spark, odd_dir)
    assert table.where(F.col("points") != 3 * F.col("wins") + F.col("draws")).count() == 0
    matches = jobs.fact_match_job(spark, odd_dir).groupBy("season").count()
    games = {r.season: r[1] for r in table.groupBy("season").sum("games").collect()}
    assert all(games[r.season] == 2 * r["count"] for r in matches.collect())
    h2h = {(r.club, r.opponent): r for r in jobs.head_to_head_job(spark, odd_dir).collect()}
    for (a, b), r in h2h.items():
        other = h2h[(b, a)]
        assert r.wins == other.losses and r.goals_for == other.goals_against
