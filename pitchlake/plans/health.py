"""Health check of the stored layer tables: readable or not, and how many rows.

The check never raises because of a missing or unreadable table. Each table
is counted by its own small job (Parquet answers a count from file footers),
so one corrupt table cannot fail the others.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from pitchlake.plans.refresh import LAYERS, LayerStore

OK, NOT_FOUND = "OK", "NOT_FOUND"
CHECK_CONCURRENCY = 4

# Tables the health check covers: Bronze, Silver and Gold (protected tables are not checked).
CHECKED_LAYERS = ("bronze", "silver", "gold")


def _status(exc: Exception) -> str:
    text = str(exc)
    if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
        return NOT_FOUND
    return f"{type(exc).__name__}: {text}"


def check_table(store: LayerStore, layer: str, table: str) -> tuple[str, str, int]:
    name = f"{layer}_{table}"
    try:
        rows = store.read(layer, table).count()
    except Exception as exc:
        return name, _status(exc), 0
    return name, OK, int(rows)


def table_health(store: LayerStore) -> DataFrame:
    """(table_name, status, row_count) for each of the sixteen checked tables.

    The per-table counts are independent small jobs and run concurrently.
    """
    targets = [(layer, table) for layer, tables in LAYERS if layer in CHECKED_LAYERS for table in tables]
    with ThreadPoolExecutor(max_workers=CHECK_CONCURRENCY) as pool:
        results = list(pool.map(lambda t: check_table(store, *t), targets))
    return store.spark.createDataFrame(results, "table_name string, status string, row_count bigint")
