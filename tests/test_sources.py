"""Sources and sinks: season files on disk, JSON Lines and layer tables, by round trip."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from pitchlake import jobs
from pitchlake.schemas import BRONZE
from pitchlake.sources.jsonl import jsonl_file_sizes, scan_jsonl, write_jsonl_chunks
from pitchlake.sources.season_documents import ingest_season_files, matches_from_documents, read_season_documents
from pitchlake.sources.tables import bronze_matches_table, overwrite_layer_table, scan_layer_table
from tests.test_deliveries import GOLDEN


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_season_files_on_disk(spark, scratch):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    with open(os.path.join(raw, "season-2024.json"), "w", encoding="utf-8") as fh:
        json.dump(GOLDEN, fh, ensure_ascii=False)
    with open(os.path.join(raw, "notes.txt"), "w") as fh:
        fh.write("not a season file")
    docs = read_season_documents(spark, raw)
    assert [r._source_file for r in docs.collect()] == ["season-2024.json"]
    bronze = ingest_season_files(spark, raw)
    assert bronze.count() == 4 and bronze.schema.simpleString() == BRONZE.simpleString()
    expected = matches_from_documents(
        spark.createDataFrame([(json.dumps(GOLDEN), "season-2024.json", datetime(2024, 5, 1))],
                              "body string, _source_file string, _ingestion_date timestamp"))
    assert _same(bronze.drop("_ingestion_date"), expected.drop("_ingestion_date"))


def test_jsonl_round_trip_keeps_all_rows(spark, scratch, odd_dir):
    bronze = bronze_matches_table(spark, odd_dir)
    path = os.path.join(scratch, "jsonl")
    write_jsonl_chunks(bronze, path, rows_per_file=500)
    assert {name.rsplit(".", 1)[1] for name in os.listdir(path) if name.startswith("part-")} == {"gz"}
    sizes = jsonl_file_sizes(spark, path)
    assert sizes.agg(F.max("rows")).first()[0] <= 500
    assert sizes.agg(F.sum("rows")).first()[0] == bronze.count()
    assert _same(scan_jsonl(spark, path, BRONZE), bronze)
    inferred = scan_jsonl(spark, path)
    assert inferred.count() == bronze.count() and "goalsPlayer" in inferred.columns


def test_layer_table_round_trip_and_replace(spark, scratch, odd_dir):
    bronze = bronze_matches_table(spark, odd_dir)
    overwrite_layer_table(bronze, scratch, "bronze", "matches")
    overwrite_layer_table(bronze, scratch, "bronze", "matches")
    assert _same(scan_layer_table(spark, scratch, "bronze", "matches"), bronze)


def test_building_block_jobs(spark, mid_dir):
    labels = jobs.round_labels_job(spark, mid_dir)
    assert labels.where(F.col("round").isNull() | F.col("season").isNull()).count() == 0
    keys = jobs.surrogate_keys_job(spark, mid_dir)
    assert keys.count() == bronze_matches_table(spark, mid_dir).count()
    assert keys.where(F.col("home").isNotNull() & F.col("home_id").isNull()).count() == 0
    masked = jobs.mask_name_columns_job(spark, mid_dir)
    assert masked.where(F.col("coach_masked") == F.col("coach")).count() == 0


def test_player_keys_are_those_of_the_dimension(spark, odd_dir):
    players = jobs.surrogate_keys_job(spark, odd_dir).selectExpr("inline(players)").distinct()
    dimension = jobs.dim_player_job(spark, odd_dir).select(*players.columns)
    assert players.count() == dimension.count() > 0 and players.exceptAll(dimension).isEmpty()
