"""Full and incremental refreshes of the layer tables.

A full refresh runs four logged stages, each reading what the previous stage
wrote (never the plan that produced it), so every stage starts from a short
lineage and a failed stage can be rerun on its own:

1. bronze: stored matches with every landing path's current delivery merged in;
2. silver: four facts from Bronze, then three dimensions from the written facts;
3. gold: eight marts from the written Silver tables;
4. security (only with a salt): two protected tables from Silver.

Each table is replaced (rows and schema); rows are counted during the write.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import schemas
from pitchlake.operators import gold, privacy, silver
from pitchlake.operators.runlog import resume_failed_runs
from pitchlake.plans.runs import RunLog, counted, write_counted
from pitchlake.sources import deliveries
from pitchlake.sources.tables import DEFAULT_FORMAT, layer_path, read_table, replace_partitions, table_exists

BRONZE_TABLES = ("matches",)
SILVER_TABLES = ("fact_match", "fact_goal", "fact_card", "fact_stat", "dim_club", "dim_stadium", "dim_player")
GOLD_TABLES = (
    "standings", "home_away_record", "scorer_ranking", "goal_trend",
    "stat_averages", "cards_by_club", "coach_record", "goals_by_interval",
)
SECURITY_TABLES = ("protected_players", "protected_matches")

# Independent tables of one layer written at the same time.
WRITE_CONCURRENCY = 4

LAYERS = (("bronze", BRONZE_TABLES), ("silver", SILVER_TABLES), ("gold", GOLD_TABLES), ("security", SECURITY_TABLES))


# These tables are partitioned by season, so an incremental refresh reads and writes
# only the folders of the seasons that changed.
PARTITIONS = {("bronze", "matches"): ["season"], ("gold", "standings"): ["season"]}
# Declared schemas of stored tables whose partition column types must not be inferred.
DECLARED = {("bronze", "matches"): schemas.BRONZE, ("gold", "standings"): schemas.STANDINGS}


class LayerStore:
    """Layer tables under one root folder, in one table format."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = DEFAULT_FORMAT):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def path(self, layer: str, table: str) -> str:
        return layer_path(self.root, layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        return read_table(self.spark, self.path(layer, table), self.fmt, DECLARED.get((layer, table)))

    def write(self, df: DataFrame, layer: str, table: str, **kw) -> int:
        kw.setdefault("partition_by", PARTITIONS.get((layer, table)))
        return write_counted(df, self.path(layer, table), self.fmt, **kw)

    def exists(self, layer: str, table: str) -> bool:
        return table_exists(self.spark, self.path(layer, table))

    def replace_partitions(self, df: DataFrame, layer: str, table: str, values: list, gather: bool = True) -> int:
        """Replace the rows of some values of the partition column; returns the rows written."""
        [column] = PARTITIONS[layer, table]
        return counted(df, lambda rows: replace_partitions(rows, self.path(layer, table), column, values, self.fmt, gather))

    def write_all(self, layer: str, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write independent tables of one layer as concurrent Spark jobs.

        Small tables leave most task slots idle when written one after the
        other; submitting them together lets the scheduler fill the cluster.
        """
        with ThreadPoolExecutor(max_workers=min(WRITE_CONCURRENCY, len(tables))) as pool:
            futures = {name: pool.submit(self.write, df, layer, name) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}


def build_bronze(store: LayerStore, bronze: DataFrame, season_files: DataFrame) -> dict[str, int]:
    merged = deliveries.merge_deliveries(bronze, season_files)
    return {"matches": store.write(merged, "bronze", "matches", gather=False)}


def build_silver(store: LayerStore) -> dict[str, int]:
    bronze = store.read("bronze", "matches")
    rows = store.write_all(
        "silver",
        {
            "fact_match": silver.fact_match(bronze),
            "fact_goal": silver.stamp_lineage(silver.fact_goal(bronze), "silver_fact_goal"),
            "fact_card": silver.stamp_lineage(silver.fact_card(bronze), "silver_fact_card"),
            "fact_stat": silver.stamp_lineage(silver.fact_stat(bronze), "silver_fact_stat"),
        },
    )
    matches = store.read("silver", "fact_match")
    goals = store.read("silver", "fact_goal")
    cards = store.read("silver", "fact_card")
    rows.update(
        store.write_all(
            "silver",
            {
                "dim_club": silver.stamp_lineage(silver.dim_club(matches), "silver_dim_club"),
                "dim_stadium": silver.stamp_lineage(silver.dim_stadium(matches), "silver_dim_stadium"),
                "dim_player": silver.stamp_lineage(silver.dim_player(goals, cards), "silver_dim_player"),
            },
        )
    )
    return rows


def gold_tables(matches: DataFrame, goals: DataFrame, cards: DataFrame, stats: DataFrame) -> dict[str, DataFrame]:
    """The eight Gold marts as DataFrames over Silver inputs."""
    sides = silver.match_sides(matches, carry=())
    return {
        "standings": gold.standings(sides),
        "home_away_record": gold.home_away_record(sides),
        "scorer_ranking": gold.scorer_ranking(goals),
        "goal_trend": gold.goal_trend(matches),
        "stat_averages": gold.stat_averages(stats),
        "cards_by_club": gold.cards_by_club(cards),
        "coach_record": gold.coach_record(silver.match_sides(matches, carry=("coach",))),
        "goals_by_interval": gold.goals_by_interval(goals),
    }


def build_gold(store: LayerStore) -> dict[str, int]:
    marts = gold_tables(
        store.read("silver", "fact_match"),
        store.read("silver", "fact_goal"),
        store.read("silver", "fact_card"),
        store.read("silver", "fact_stat"),
    )
    return store.write_all("gold", {name: silver.stamp_lineage(df, f"gold_{name}") for name, df in marts.items()})


def build_security(store: LayerStore, salt: str) -> dict[str, int]:
    players = privacy.protected_players(store.read("silver", "dim_player"), salt)
    matches = privacy.protected_matches(store.read("silver", "fact_match"), salt)
    return store.write_all("security", {"protected_players": players, "protected_matches": matches})


def refresh_layers(
    spark: SparkSession,
    bronze: DataFrame,
    season_files: DataFrame,
    store: LayerStore,
    log: RunLog,
    salt: str | None = None,
    source_path: str | None = None,
    start_stage: str = "bronze",
) -> DataFrame:
    """One full refresh; returns (layer, table, rows) for every table written.

    A failed stage is logged as FAILED with its error text and stops the run;
    tables already written by earlier stages stay written. ``start_stage``
    resumes a stopped run (same ``log.execution_id``) from that stage: earlier
    stages are not rerun and their tables are used as written.
    """
    order = [layer for layer, _ in LAYERS]
    if start_stage not in order:
        raise ValueError(f"unknown stage: {start_stage!r}")
    first = order.index(start_stage)
    written: list[tuple[str, str, int]] = []

    def run(layer: str, task: str, src: str | None, build) -> None:
        if order.index(layer) < first:
            return
        with log.stage(layer, task, src, layer_path(store.root, layer, ""), secrets=(salt,) if salt else ()) as result:
            for table, rows in build().items():
                result.add(table, rows)
                written.append((layer, table, rows))

    run("bronze", "merge_deliveries", source_path, lambda: build_bronze(store, bronze, season_files))
    run("silver", "transform_silver", store.path("bronze", "matches"), lambda: build_silver(store))
    run("gold", "build_gold_tables", layer_path(store.root, "silver", ""), lambda: build_gold(store))
    if salt:
        run("security", "build_security_views", layer_path(store.root, "silver", ""), lambda: build_security(store, salt))
    return spark.createDataFrame(written, "layer string, table string, rows bigint")


def resume_refresh(
    spark: SparkSession,
    bronze: DataFrame,
    season_files: DataFrame,
    store: LayerStore,
    log: RunLog,
    salt: str | None = None,
    source_path: str | None = None,
) -> DataFrame | None:
    """Continue the run of ``log.execution_id`` from its first stage without success, as its run log tells.

    The run goes on under its own id and uses the tables of finished stages as they are.
    Returns what :func:`refresh_layers` does, or None if no stage is left to do."""
    logged = log.read().where(F.col("execution_id") == log.execution_id)
    unfinished = resume_failed_runs(logged).first()
    if unfinished is None and not logged.isEmpty():
        return None
    # A run that stopped before it logged anything begins anew.
    stage = unfinished.resume_stage if unfinished else "bronze"
    if stage == "security" and not salt:
        return None
    return refresh_layers(spark, bronze, season_files, store, log, salt, source_path, start_stage=stage)


def incremental_standings(
    spark: SparkSession,
    store: LayerStore,
    bronze: DataFrame,
    season_files: DataFrame,
    log: RunLog,
) -> DataFrame:
    """Apply current deliveries to Bronze and recompute Gold standings only for
    the seasons whose Bronze rows changed; other seasons' files are kept.

    ``bronze`` is what the store's Bronze holds; a store without Bronze gets all of it.
    Seasons that lost all rows disappear. The touched seasons are logged in the run log.
    """
    touched_df = deliveries.touched_seasons(bronze, season_files)
    # One value per season: a list bounded by the number of seasons, not rows.
    touched = sorted(r.season for r in touched_df.collect())
    note = "touched seasons: " + ",".join(str(s) for s in touched)
    with log.stage("gold", "incremental_standings", store.path("bronze", "matches"), store.path("gold", "standings"), note) as result:
        if store.exists("bronze", "matches"):
            merged = deliveries.merge_deliveries(bronze.where(F.col("season").isin(touched)), season_files)
            result.add("matches", store.replace_partitions(merged, "bronze", "matches", touched, gather=False))
        else:
            result.add("matches", store.write(deliveries.merge_deliveries(bronze, season_files), "bronze", "matches", gather=False))
        changed = store.read("bronze", "matches").where(F.col("season").isin(touched))
        rebuilt = gold.standings(silver.match_sides(silver.fact_match(changed, stamp=False), carry=()))
        rebuilt = silver.stamp_lineage(rebuilt, "gold_standings")
        result.add("standings", store.replace_partitions(rebuilt, "gold", "standings", touched))
    return store.read("gold", "standings").select(*[c for c in schemas.STANDINGS.fieldNames() if not c.startswith("_")])
