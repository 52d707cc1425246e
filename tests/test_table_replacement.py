"""Stored tables are replaced as a whole or not at all."""

import os

import pytest
from pyspark.sql import functions as F

from pitchlake import table_jobs
from pitchlake.operators import gold, silver
from pitchlake.plans.refresh import LayerStore, build_bronze
from pitchlake.sources.tables import (
    bronze_matches_table,
    overwrite_layer_table,
    read_table,
    replace_partitions,
    replace_table,
    scan_layer_table,
)


def _failing(spark):
    # Made-up rows of which the last one fails the write.
    return spark.range(0, 1000, 1, 4).select(F.when(F.col("id") == 999, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).alias("id"))


def test_failed_write_keeps_the_old_table(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(spark.range(10), path)
    with pytest.raises(Exception, match="broken row"):
        replace_table(_failing(spark), path)
    assert read_table(spark, path).count() == 10


def test_table_whose_first_write_failed_does_not_exist(spark, scratch):
    path = os.path.join(scratch, "t")
    with pytest.raises(Exception, match="broken row"):
        replace_table(_failing(spark), path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, path)


def test_replacement_changes_schema_and_may_read_the_table(spark, scratch):
    overwrite_layer_table(spark.range(5), scratch, "gold", "t")
    old = scan_layer_table(spark, scratch, "gold", "t")
    overwrite_layer_table(old.select(F.col("id").cast("string").alias("name")), scratch, "gold", "t")
    new = scan_layer_table(spark, scratch, "gold", "t")
    assert new.columns == ["name"] and new.count() == 5


def test_files_follow_seasons_not_tasks(spark, scratch, small_dir):
    store = LayerStore(spark, scratch)
    bronze = bronze_matches_table(spark, small_dir)
    store.write(bronze.repartition(40), "bronze", "matches")
    stored = store.read("bronze", "matches")
    assert stored.count() == bronze.count()
    assert len(stored.inputFiles()) <= 2 * bronze.select("season").distinct().count()


def test_a_merge_writes_stored_rows_where_they_are_read(spark, scratch, small_dir):
    store = LayerStore(spark, scratch)
    bronze = bronze_matches_table(spark, small_dir)
    season = bronze.groupBy("season").count().orderBy(F.desc("count")).first().season
    no_files = spark.createDataFrame([], "file_path string, landed_at timestamp, body string")
    assert build_bronze(store, bronze.repartition(4), no_files) == {"matches": bronze.count()}
    stored = store.read("bronze", "matches")
    assert sorted(map(str, stored.collect())) == sorted(map(str, bronze.select(*stored.columns).collect()))
    assert len([f for f in stored.inputFiles() if f"season={season}/" in f]) == 4


def _files(df, *values):
    return {f for f in df.inputFiles() if any(f"/p={v}/" in f for v in values)}


def test_replaced_partitions_leave_the_other_files(spark, scratch):
    path, schema = os.path.join(scratch, "t"), spark.range(0).selectExpr("id", "id as p").schema
    replace_table(spark.range(12).selectExpr("id", "id % 4 as p"), path, partition_by=["p"])
    before = read_table(spark, path, schema=schema)
    replace_partitions(spark.range(20, 23).selectExpr("id", "1L as p"), path, "p", [1, 2])
    after = read_table(spark, path, schema=schema)
    assert sorted(map(tuple, after.collect())) == [(0, 0), (3, 3), (4, 0), (7, 3), (8, 0), (11, 3), (20, 1), (21, 1), (22, 1)]
    assert _files(after, 0, 3) == _files(before, 0, 3) and not _files(after, 1, 2) & _files(before, 1, 2)
    assert before.count() == 12
    failing = _failing(spark).selectExpr("id", "0L as p")
    with pytest.raises(Exception, match="broken row"):
        replace_partitions(failing, path, "p", [0])
    assert read_table(spark, path, schema=schema).count() == 9
    # Partitions of a third version, then none at all.
    replace_partitions(spark.range(1).selectExpr("id", "5L as p"), path, "p", [5])
    assert read_table(spark, path, schema=schema).where("p = 5 or p = 0").count() == 4
    replace_partitions(spark.range(0).selectExpr("id", "5L as p"), path, "p", [0, 1, 3, 5])
    assert read_table(spark, path, schema=schema).count() == 0


def test_incremental_refresh_writes_only_touched_seasons(spark, scratch, small_dir):
    from pitchlake.plans.refresh import incremental_standings
    from pitchlake.plans.runs import RunLog

    store, log = LayerStore(spark, scratch), RunLog(spark, os.path.join(scratch, "log"))
    matches = bronze_matches_table(spark, small_dir)
    store.write(matches, "bronze", "matches")
    store.write(gold.standings(silver.match_sides(silver.fact_match(matches, stamp=False))), "gold", "standings")
    body = '{"1": [{"clubs": {"home": "A", "away": "B"}, "goals": {"home": "1", "away": "0"}}]}'
    files = spark.createDataFrame([("in/new-2024.json", body)], "file_path string, body string").withColumn("landed_at", F.current_timestamp())
    old = {t: store.read(*t).inputFiles() for t in (("bronze", "matches"), ("gold", "standings"))}
    table = incremental_standings(spark, store, store.read("bronze", "matches"), files, log)
    assert table.where("season = 2024 and club = 'A'").first().points == 3
    assert store.read("bronze", "matches").count() == matches.count() + 1
    for t, names in old.items():
        new = store.read(*t).inputFiles()
        assert {f for f in new if "season=2024/" not in f} == {f for f in names if "season=2024/" not in f}
        assert not {f for f in new if "season=2024/" in f} & set(names)


PLAIN = [
    ("silver", "fact_match"), ("silver", "fact_goal"), ("silver", "fact_card"), ("silver", "fact_stat"),
    ("silver", "dim_club"), ("silver", "dim_stadium"), ("silver", "dim_player"), ("gold", "standings"),
    ("gold", "home_away_record"), ("gold", "scorer_ranking"), ("gold", "goal_trend"), ("gold", "stat_averages"),
    ("gold", "cards_by_club"), ("gold", "coach_record"), ("gold", "goals_by_interval"),
]


@pytest.mark.parametrize("layer, table", PLAIN)
def test_table_jobs_store_their_table(spark, scratch, small_dir, layer, table):
    overwrite_layer_table(spark.range(3), scratch, layer, table)
    returned = getattr(table_jobs, f"store_{table}")(spark, small_dir, scratch)
    stored = scan_layer_table(spark, scratch, layer, table)
    assert returned.count() == stored.count() > 0 and "id" not in stored.columns
    assert [r[0] for r in stored.select("_stage").distinct().collect()] == [f"{layer}_{table}"]


@pytest.mark.parametrize("table", ["protected_players", "protected_matches"])
def test_protected_table_jobs_store_their_table(spark, scratch, small_dir, table):
    returned = getattr(table_jobs, f"store_{table}")(spark, small_dir, "made-up-salt", scratch)
    assert returned.count() == scan_layer_table(spark, scratch, "security", table).count() > 0
