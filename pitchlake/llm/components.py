"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every node of the
    edges (``a``, ``b``) that is not itself the smallest.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node
    around it; the edges turn into one star for each component in logarithmically many rounds.
    No node's neighbours are ever gathered in one row."""
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    links, state = stored(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        around = links.union(links.select("v", "u"))
        least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = around.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.union(least).distinct(), "links")
