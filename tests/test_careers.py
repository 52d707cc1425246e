"""Players' spells and coaches' playing styles against plain Python over the same rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitchlake import jobs
from pitchlake.functions.numbers import decimal_with_comma
from pitchlake.functions.text import normalize_name
from pitchlake.operators.silver import fact_card, fact_goal
from pitchlake.sources.tables import bronze_matches_table


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_player_club_history(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    bronze = bronze_matches_table(spark, tables_dir).distinct()
    names = [normalize_name(F.col(c)).alias(c) for c in ("player", "club")]
    seen = defaultdict(lambda: defaultdict(list))
    for kind, facts in (("goals", fact_goal(bronze)), ("cards", fact_card(bronze))):
        for r in facts.select("match_id", "match_date", *names).collect():
            if r.match_date and r.player and r.club:
                seen[r.player][r.club].append((r.match_date, r.match_id, kind))
    want = set()
    for player, clubs in seen.items():
        last = max(date for events in clubs.values() for date, _, _ in events)
        for club, events in clubs.items():
            elsewhere = {date for other, rows in clubs.items() if other != club for date, _, _ in rows}
            spells = []
            for event in sorted(events):
                if not spells or any(spells[-1][-1][0] < date < event[0] for date in elsewhere):
                    spells.append([])
                spells[-1].append(event)
            for s in spells:
                kinds = [kind for _, _, kind in s]
                want.add((player, club, s[0][0], s[-1][0], len({m for _, m, _ in s}), kinds.count("goals"), kinds.count("cards"), s[-1][0] == last))
    got = [tuple(r) for r in jobs.player_club_history_job(spark, tables_dir).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_coach_playing_style(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    stats = bronze_matches_table(spark, tables_dir).select("season", "coach", "formation", F.explode("stats").alias("s")).select(
        "season", "coach", "formation", "s.stat", *[decimal_with_comma(F.col(f"s.{side}")).alias(side) for side in ("home", "away")]
    )
    rows = [r for r in stats.collect() if (r.stat or "").strip(" ")]
    season, own = defaultdict(list), defaultdict(list)
    for r in rows:
        season[r.season, r.stat] += [v for v in (r.home, r.away) if v is not None]
    usual = {k: sum(v) / len(v) for k, v in season.items() if v}
    for r in rows:
        for us, them in (("home", "away"), ("away", "home")):
            coach, formation = r.coach[us], r.formation[us]
            if r[us] is not None and (coach or "").strip(" ") and (formation or "").strip(" "):
                own[coach, formation, r.stat].append((r[us], r[them], usual[r.season, r.stat]))
    got = {(r.coach, r.formation, r.stat): tuple(r)[3:] for r in jobs.coach_playing_style_job(spark, tables_dir).collect()}
    assert set(got) == set(own)
    for key, values in own.items():
        beside = [o for _, o, _ in values if o is not None]
        n, mean_own, mean_opponent, season_mean = got[key]
        assert n == len(values) and mean_own == pytest.approx(sum(v for v, _, _ in values) / n)
        assert season_mean == pytest.approx(sum(u for _, _, u in values) / n)
        assert mean_opponent == (pytest.approx(sum(beside) / len(beside)) if beside else None)
