"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns several points of a ring of 4,096 cells, and a row belongs to the
first point clockwise from its key's hash. A shard takes rows up to its capacity;
what overflows continues clockwise to the next shard with room. Capacities are the
equal shares of all rows (they differ by one at most and add up to the row count),
so the shards are balanced exactly, and a change of the shard count moves little
more than the rows that the new shard needs.

Only SQL expressions touch rows. The driver sees one count per cell, 4,096 numbers
at any input size, and plans from them which ranks of a cell go to which shard.

NULL keys hash alike and share a cell. Rows with equal keys are placed in an order
given by ``tie_breaks``; identical rows may swap places, which changes no shard's size.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 12
CELLS = 1 << CELL_BITS
VIRTUAL_NODES = 64


def ring_points(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """The ring's (cell, shard) points, clockwise."""

    def cell(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") >> (64 - CELL_BITS)

    return sorted((cell(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def place(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[dict[str, int]]:
    """Which ranks (from ``lo`` up to ``hi``) of each cell go to which shard, and the slot of the first."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    points = ring_points(shards, virtual_nodes)
    cells = [c for c, _ in points]
    spans: list[dict[str, int]] = []

    def take(cell: int, lo: int, hi: int, shard: int) -> int:
        n = min(hi - lo, room[shard] - used[shard])
        if n > 0:
            spans.append({"cell": cell, "lo": lo, "hi": lo + n, "shard": shard, "slot": used[shard]})
            used[shard] += n
        return lo + n

    left = []
    for cell in sorted(counts):
        start = bisect_left(cells, cell) % len(points)
        lo = take(cell, 0, counts[cell], points[start][1])
        if lo < counts[cell]:
            left.append((cell, start, lo))
    for cell, start, lo in left:
        step = start
        while lo < counts[cell]:
            step += 1
            lo = take(cell, lo, counts[cell], points[step % len(points)][1])
    return spans


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", tie_breaks: tuple[Column, ...] = (), virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """The rows with ``shard`` (from 0) and ``slot``, their place in the shard without gaps.
    Columns of these two names are replaced."""
    hashed = F.xxhash64(F.col(f"`{key}`"))
    cell = F.shiftrightunsigned(hashed, 64 - CELL_BITS).cast("int")
    counts = {r["cell"]: r["count"] for r in rows.select(cell.alias("cell")).groupBy("cell").count().collect()}
    spans = rows.sparkSession.range(1).select(
        F.inline(
            F.from_json(
                F.lit(json.dumps(place(counts, shards, virtual_nodes))),
                "array<struct<cell:int,lo:long,hi:long,shard:int,slot:long>>",
            )
        )
    )
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    within = Window.partitionBy("at").orderBy("hash", *[f"tie_{i}" for i in range(len(tie_breaks))])
    ranked = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        cell.alias("at"),
        hashed.alias("hash"),
        *[t.alias(f"tie_{i}") for i, t in enumerate(tie_breaks)],
    ).select("row", "at", (F.row_number().over(within) - 1).cast("long").alias("rank"))
    # At most two spans a cell and one more for each shard that fills up: a bounded table.
    placed = ranked.join(
        F.broadcast(spans), (F.col("at") == F.col("cell")) & (F.col("rank") >= F.col("lo")) & (F.col("rank") < F.col("hi"))
    )
    return placed.select(
        *[F.col("row").getField(c).alias(c) for c in kept],
        "shard",
        (F.col("slot") + F.col("rank") - F.col("lo")).alias("slot"),
    )
