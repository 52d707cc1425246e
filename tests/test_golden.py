"""A hand-checked season: every Silver and Gold table of a four-match document."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pitchlake.operators import gold, reports, silver
from pitchlake.sources.season_documents import matches_from_documents
from tests.test_deliveries import GOLDEN


@pytest.fixture(scope="module")
def golden(spark):
    docs = spark.createDataFrame(
        [(json.dumps(GOLDEN), "season-2024.json", datetime(2024, 5, 1))],
        "body string, _source_file string, _ingestion_date timestamp",
    )
    bronze = matches_from_documents(docs).cache()
    matches = silver.fact_match(bronze, stamp=False)
    return bronze, matches, silver.fact_goal(bronze), silver.fact_card(bronze), silver.fact_stat(bronze)


def test_row_counts(golden):
    bronze, matches, goals, cards, stats = golden
    assert (matches.count(), goals.count(), cards.count(), stats.count()) == (4, 4, 2, 2)
    assert silver.dim_club(matches).count() == 4
    assert silver.dim_stadium(matches).count() == 2
    assert silver.dim_player(goals, cards).count() == 3


def test_match_ids_and_event_ids(golden):
    _, matches, goals, cards, _ = golden
    ids = {(r.round, r.home): r.match_id for r in matches.collect()}
    assert ids[(1, "Alfa")] == "9b816ea8742196a0ec001e8910c95bd2"
    assert ids[(2, "Delta")] == "074cb1e6f777aa2663dd55f774f44261"
    # Away-side events carry their own match's id, never the id of the swapped pair.
    away = goals.where(~F.col("is_home")).select("match_id").union(cards.where(~F.col("is_home")).select("match_id"))
    assert {r.match_id for r in away.collect()} <= set(ids.values())
    assert "e7a3c5342fb812f4388d8b072480a243" not in {r.match_id for r in away.collect()}


def test_standings(golden):
    _, matches, *_ = golden
    rows = [tuple(r) for r in gold.standings(silver.match_sides(matches)).orderBy("rank").drop("season").collect()]
    assert rows == [
        (1, "Alfa", 3, 2, 1, 0, 0, 2, 1, 1, 50.0),
        (2, "Beta", 3, 2, 1, 0, 1, 2, 2, 0, 50.0),
        (3, "Delta", 1, 2, 0, 1, 0, 0, 0, 0, 16.67),
        (4, "Gama", 1, 2, 0, 1, 1, 0, 1, -1, 16.67),
    ]


def test_unplayed_match_counts_as_having_a_winner(golden):
    _, matches, *_ = golden
    r = gold.goal_trend(matches).first()
    assert (r.matches, r.goals, r.goals_per_match, r.matches_with_winner) == (4, 4, 1.33, 3)
    postponed = matches.where(F.col("home") == "Delta").first()
    assert postponed.winner == "DRAW" and postponed.is_draw is None


def test_scorers_minutes_cards_stats_coaches(golden):
    _, matches, goals, cards, stats = golden
    assert {(r.rank, r.player, r.club, r.goals, r.matches_scored) for r in gold.scorer_ranking(goals).collect()} == {
        (1, "Rui", "Alfa", 2, 1), (1, "Téo", "Beta", 2, 2)}
    assert {(r.bucket, r.goals) for r in gold.goals_by_interval(goals).collect()} == {
        ("0-15", 1), ("16-30", 1), ("90+", 1)}
    assert {(r.bucket, r.goals) for r in gold.goals_by_interval(goals, stoppage="fold").collect()} == {
        ("0-15", 1), ("16-30", 1), ("31-45", 1), ("90+", 1)}
    assert {(r.club, r.yellow_cards, r.red_cards) for r in gold.cards_by_club(cards).collect()} == {
        ("Alfa", 1, 0), ("Beta", 0, 1)}
    assert {(r.stat, r.side, r.mean) for r in gold.stat_averages(stats).collect()} == {
        ("Possession", "HOME", 60.0), ("Possession", "AWAY", 40.0), ("Shots", "HOME", 8.0)}
    assert {(r.club, r.coach, r.points, r.games, r.points_pct) for r in gold.coach_record(silver.match_sides(matches)).collect()} == {
        ("Alfa", "Ana", 3, 1, 100.0), ("Beta", "Bo", 3, 2, 50.0)}


def test_home_advantage_and_titles(golden):
    _, matches, *_ = golden
    sides = silver.match_sides(matches)
    adv = {r.side: r.avg_points_pct for r in reports.home_advantage(gold.home_away_record(sides)).collect()}
    assert adv["HOME"] == pytest.approx(58.3325) and adv["AWAY"] == pytest.approx(8.3325)
    champions = reports.season_champions(gold.standings(sides))
    assert [(r.club, r.titles) for r in reports.title_counts(champions).collect()] == [("Alfa", 1)]
