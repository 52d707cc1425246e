"""Flat CSV extracts, written by Python's own CSV writer, against the rows they were made from."""

import csv
import os

import pytest

from pitchlake import table_jobs
from pitchlake.sources.csv_extracts import matches_from_extracts
from pitchlake.sources.tables import scan_layer_table

# Made-up matches with every kind of text that CSV has to protect.
ODD = ['Sao "Joao", FC', "two\nlines", " outer ", "  ", "\\", '"', "Grêmio", "a,b", "\r\nx"]
HEADS = {
    "matches": ["ID", "season", "round", "date", "hour", "home", "away", "home_goals", "away_goals", "stadium", "note"],
    "goals": ["ID", "side", "player", "minute"],
    "cards": ["ID", "side", "color", "player", "minute"],
    "stats": ["ID", "side", "stat", "value"],
}


def write(folder, name, lines, head=None):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([head or HEADS[name], *lines])
    os.makedirs(os.path.join(folder, name), exist_ok=True)
    os.replace(os.path.join(folder, f"{name}.csv"), os.path.join(folder, name, "part.csv"))


def test_extracts_become_nested_matches(spark, scratch):
    matches = [[f"m{i}", 2020 + i, i, text, "", text, "B", "1", "", text, None] for i, text in enumerate(ODD)]
    matches += [matches[0], ["", 2024, 1, *["x"] * 8]]
    write(scratch, "matches", matches)
    write(scratch, "goals", [["m0", "HOME", t, "1'"] for t in [*ODD, "", ODD[0]]] + [["gone", "HOME", "x", "2'"], ["", "AWAY", "y", "3'"]])
    write(scratch, "cards", [["m1", "AWAY", "RED", "p", "5'"], ["m1", "AWAY", "RED", "", "9'"]])
    write(scratch, "stats", [])
    rows = table_jobs.store_csv_extracts(spark, scratch, scratch + "/store").collect()
    assert scan_layer_table(spark, scratch + "/store", "bronze", "csv_matches").count() == len(rows) == len(matches)
    got = sorted(rows, key=lambda r: (r.season, r.home))
    want = sorted(matches, key=lambda m: (m[1], m[5]))
    assert [tuple(r)[:10] for r in got] == [tuple(None if v == "" else v for v in m[1:]) for m in want]
    goals = sorted((("HOME", t or None, "1'") for t in [*ODD, "", ODD[0]]), key=lambda g: (g[1] is not None, (g[1] or "").encode()))
    for row, match in zip(got, want, strict=True):
        assert [tuple(g) for g in row.goals] == (goals if match[0] == "m0" else [])
        assert [tuple(c) for c in row.cards] == ([("AWAY", "RED", None, "9'"), ("AWAY", "RED", "p", "5'")] if match[0] == "m1" else [])
        assert row.stats == []


def test_a_file_with_other_columns_fails(spark, scratch):
    for name in HEADS:
        write(scratch, name, [], ["ID", "other", *HEADS[name][2:]])
    write(scratch, "goals", [["m0", "HOME", "x", "1'"]], ["ID", "player", "side", "minute"])
    with pytest.raises(Exception, match="header"):
        matches_from_extracts(spark, scratch).collect()
