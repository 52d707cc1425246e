"""A Merkle manifest of a table: one root for all rows, and for every row a proof that it is in it.

Each row's digest is a leaf of its tree, every ``FANOUT`` consecutive nodes become one, and
the trees' roots, in the order of their names, form one more tree. A row's proof lists the
digests beside its path, so whoever holds the root can check the row without the table.

The proofs are built by a butterfly exchange. Leaves are cut into aligned parts of
``FANOUT ** LEVELS`` and each part hashes its own subtree. Then groups of ``FANOUT`` parts
swap their subtree roots, next groups that hold ``FANOUT`` of the first ones, and so on.
All parts of a group hash their common ancestor anew, so each ends with its whole upper
path and the root after logarithmically many rounds, with no way back down.

A NULL tree name is a tree of its own, the first one. NULL keys come first, and rows with
equal keys are ordered by their digests, so repeated rows have a leaf each. An empty table
has no leaves and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored

FANOUT = 8
LEVELS = 3
PATH = "array<struct<before:string,after:string>>"
#: Rows of a lookup table up to which it is broadcast.
BROADCAST_ROWS = 1_000_000
#: The same for parts with their upper paths, which take a few KB each.
BROADCAST_PATHS = 30_000


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of the fields, each as ``-`` if NULL, else as its number of UTF-8 bytes, ``:`` and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def digest_of(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: digest_of(F.slice(nodes, i * FANOUT + 1, FANOUT)))


def beside(nodes: Column, place: Column) -> Column:
    """What stands before and after the node at ``place`` in its run."""
    return F.struct(
        F.array_join(F.slice(nodes, 1, place), "").alias("before"),
        F.array_join(F.slice(nodes, place + 2, FANOUT), "").alias("after"),
    )


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` (``tree`` and others) with ``position`` in the tree and the tree's ``size``.

    Rows are dealt out by range, so a tree of any size is spread over many tasks."""
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = stored(dealt.withColumn("_id", F.monotonically_increasing_id()), "ordered")
    dealt = dealt.withColumn("_range", F.shiftright("_id", 33))
    ranges = dealt.groupBy("tree", "_range").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_rows").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = stored(ranges.select("tree", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size")), "ranges")
    if ranges.count() <= BROADCAST_ROWS:
        ranges = F.broadcast(ranges)
    return dealt.join(ranges, ["tree", "_range"]).withColumn("position", F.col("_id") + F.col("_shift")).drop("_id", "_range", "_shift")


def butterfly(parts: DataFrame) -> DataFrame:
    """``tree``, ``part``, ``node`` and ``path`` for every part of a tree: its root and what stands beside the way to it.

    ``parts`` has ``tree``, ``part`` (from 0), ``parts`` (how many the tree has) and ``node``."""
    parts = parts.withColumn("path", F.array().cast(PATH))
    most, span = parts.agg(F.max("parts")).first()[0] or 0, 1
    while span < most:
        parts = stored(swap(parts, span), "swap")
        span *= FANOUT
    return parts.drop("parts")


def swap(parts: DataFrame, span: int) -> DataFrame:
    """One round: each part gets the nodes of its group's subtrees, ``span`` parts wide, from parts at its own offset.

    The last subtree may have fewer parts; these also serve the offsets that it lacks."""
    subtree, offset = F.floor(F.col("part") / span), F.col("part") % span
    width = F.least(F.lit(span), F.col("parts") - subtree * span)
    last = F.when(subtree % FANOUT == 0, offset).otherwise(F.lit(span - 1).cast("long"))
    sent = parts.withColumn("to", F.explode(F.sequence(offset, last, width)))
    groups = sent.groupBy("tree", "parts", F.floor(subtree / FANOUT).alias("group"), "to").agg(
        F.array_sort(F.collect_list(F.struct(subtree.alias("subtree"), "node"))).alias("nodes"),
        F.collect_list(F.when(F.col("to") == offset, F.struct("part", "path"))).alias("members"),
    )
    got = groups.select("tree", "parts", F.col("nodes.node").alias("nodes"), F.inline("members"))
    place = (subtree % FANOUT).cast("int")
    return got.select(
        "tree", "part", "parts",
        F.when(F.col("parts") > span, digest_of(F.col("nodes"))).otherwise(F.get("nodes", F.lit(0))).alias("node"),
        F.when(F.col("parts") > span, F.array_append("path", beside(F.col("nodes"), place))).otherwise(F.col("path")).alias("path"),
    )


def subtrees(leaves: DataFrame) -> DataFrame:
    """``tree``, ``part``, ``parts``, ``node`` and the part's ``rows``, each with its ``leaf`` and the path to ``node``."""
    width = FANOUT**LEVELS
    parts = leaves.groupBy("tree", "size", F.floor(F.col("position") / width).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("position", "leaf", "row"))).alias("rows")
    )
    parts = parts.withColumn("level0", F.col("rows.leaf"))
    for level in range(LEVELS):
        below = F.col(f"level{level}")
        # A tree is done when one node is left; until then even a run of one is hashed.
        parts = parts.withColumn(f"level{level + 1}", F.when(F.col("size") > FANOUT**level, parents(below)).otherwise(below))

    def path(i: Column) -> Column:
        steps = []
        for level in range(LEVELS):
            at = F.floor(i / FANOUT**level).cast("int")
            run = F.slice(F.col(f"level{level}"), at - at % FANOUT + 1, FANOUT)
            steps.append(F.when(F.col("size") > FANOUT**level, beside(run, at % FANOUT)))
        return F.filter(F.array(*steps), lambda step: step.isNotNull())

    return parts.select(
        "tree", "part", F.ceil(F.col("size") / width).alias("parts"), F.get(f"level{LEVELS}", F.lit(0)).alias("node"),
        F.transform("rows", lambda r, i: F.struct(r["row"].alias("row"), r["leaf"].alias("leaf"), path(i).alias("path"))).alias("rows"),
    )


def manifest(rows: DataFrame, tree: Column, key: Column, leaf: Column, keep: list[Column]) -> DataFrame:
    """For every row the kept columns, its ``leaf``, the ``subroot`` of its tree, the ``root`` and its ``proof``.

    The proof lists, from the leaf to the root, the digests that stand before and after the
    path's node in its run, each 64 characters long, without separators."""
    name = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit("-"))
    leaves = rows.select(name.alias("tree"), key.alias("key"), leaf.alias("leaf"), F.struct(*keep).alias("row"))
    # Stored leaf by leaf: readers take thousands of rows at a time, which must not be whole parts.
    below = subtrees(in_order(leaves, "key", "leaf").drop("key"))
    # The inner explode would add a filter for empty parts, of which there are none, and hash whole parts again for each leaf.
    below = stored(below.select("tree", "part", "parts", "node", F.posexplode_outer("rows").alias("place", "r")), "subtrees")
    paths = butterfly(below.where("place = 0").select("tree", "part", "parts", "node"))
    subroots = paths.where("part = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    subroots = in_order(subroots, "name").withColumnsRenamed({"position": "part", "size": "parts"})
    tops = butterfly(subroots.drop("name")).select("part", F.col("node").alias("root"), F.col("path").alias("top"))
    tops = subroots.select("part", F.col("name").alias("tree")).join(tops, "part").drop("part")
    upper = paths.withColumnRenamed("node", "subroot").join(tops, "tree").select("tree", "part", "subroot", "root", F.concat("path", "top").alias("upper"))
    upper = stored(upper, "upper")
    if upper.count() <= BROADCAST_PATHS:
        upper = F.broadcast(upper)
    proven = below.select("tree", "part", "r").join(upper, ["tree", "part"])
    return proven.select("r.row.*", "r.leaf", "subroot", "root", F.concat("r.path", "upper").alias("proof"))
