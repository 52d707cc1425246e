"""Different rows are told apart by their digests."""

import pytest

from pitchlake.functions import keys


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_each_different_row_once(spark, monkeypatch, limit):
    monkeypatch.setattr(keys, "BROADCAST_ROWS", limit)
    rows = [
        "(NULL, 'x', NULL, NULL, NULL, NULL)", "('x', NULL, NULL, NULL, NULL, NULL)", "(NULL, NULL, NULL, NULL, NULL, NULL)",
        "('', NULL, NULL, NULL, NULL, NULL)", "(NULL, NULL, NULL, struct(NULL, NULL), NULL, NULL)",
        "(NULL, NULL, NULL, struct('x', NULL), array(), NULL)", "(NULL, NULL, NULL, struct(NULL, 'x'), array(NULL), NULL)",
        "('a', 'b', timestamp'2024-01-01 00:00:00.000001', NULL, array('a', 'b'), map('k', 1, 'l', 2))",
        "('a', 'b', timestamp'2024-01-01 00:00:00.000002', NULL, array('a,b'), map('k', 1, 'l', 2))",
    ]
    same = rows[7].replace("map('k', 1, 'l', 2)", "map('l', 2, 'k', 1)")
    values = ", ".join([*rows, *rows[::2], *rows[:1], same])
    table = spark.sql(f"select * from values {values} as t(a, b, at, pair, items, m)")
    got = keys.distinct_rows(table)
    assert got.columns == table.columns
    assert got.count() == len(rows)
