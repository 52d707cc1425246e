"""The title race against a league table counted anew after every round."""

import re
from collections import defaultdict

import pytest

from pitchlake import jobs
from pitchlake.sources.tables import bronze_matches_table


def _score(text):
    text = (text or "").strip(" ")
    return int(text) if re.fullmatch(r"[+-]?\d+", text) else None


def _add(a, b):
    return b if a is None else a if b is None else a + b


def _race(matches):
    """(round, club) -> rank, points, games, goal difference and points behind, for one file."""
    out = {}
    for now in sorted({m[0] for m in matches}):
        table = defaultdict(lambda: [0, 0, 0, None, None])
        for number, home, away, hs, as_ in matches:
            if number <= now:
                for club, ours, theirs in ((home, hs, as_), (away, as_, hs)):
                    row, known = table[club], ours is not None and theirs is not None
                    won = known and ours > theirs
                    row[0] += 3 if won else int(known and ours == theirs)
                    row[1] += 1
                    row[2] += won
                    row[3], row[4] = _add(row[3], ours), _add(row[4], theirs)
        keys = {}
        for club, (points, _, wins, scored, conceded) in table.items():
            diff = None if scored is None or conceded is None else scored - conceded
            keys[club] = tuple((v is not None, v or 0) for v in (points, wins, diff, scored))
        order = sorted(set(keys.values()), reverse=True)
        most = max(row[0] for row in table.values())
        for club, row in table.items():
            diff = keys[club][2]
            out[now, club] = (order.index(keys[club]) + 1, row[0], row[1], diff[1] if diff[0] else None, most - row[0])
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_race_equals_the_table_after_each_round(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    files = defaultdict(list)
    for r in bronze_matches_table(spark, tables_dir).select("season", "_source_file", "round", "clubs", "goals").collect():
        files[r.season, r._source_file].append((r.round, r.clubs.home, r.clubs.away, _score(r.goals.home), _score(r.goals.away)))
    want = {(*file, *at): row for file, matches in files.items() for at, row in _race(matches).items()}
    got = jobs.title_race_job(spark, tables_dir).collect()
    assert len(got) == len(want) and {tuple(r)[:4]: tuple(r)[4:] for r in got} == want
