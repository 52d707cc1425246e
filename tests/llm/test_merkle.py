"""The Merkle manifest against a plain construction of the same trees."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pitchlake.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*fields):
    return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def build(nodes):
    """The root, and for every leaf the nodes before and after its path, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at, strict=True):
            first = i - i % merkle.FANOUT
            proof.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + merkle.FANOUT])))
        at = [i // merkle.FANOUT for i in at]
        nodes = [sha(*nodes[i : i + merkle.FANOUT]) for i in range(0, len(nodes), merkle.FANOUT)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_those_of_whole_trees(spark, monkeypatch, levels):
    # One level in a part makes many parts, so that the exchange takes several rounds with ragged groups.
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {None: 9, "": 1, "de": 65, "en": 600, "é": 8, **{f"x{i}": 2 for i in range(9)}}
    rows = [(i, lang, f"text {i}") for lang, n in sizes.items() for i in range(n)]
    rows += [(3, "de", "text 3"), (None, "de", None)]
    table = spark.createDataFrame(rows, "id long, tree string, leaf string")
    leaf = merkle.record_digest("id", "tree", "leaf")
    proven = merkle.manifest(table, F.col("tree"), F.col("id"), leaf, [F.col("id"), F.col("tree").alias("position")])
    got = sorted((r.position or "-", r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in proven.collect())

    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, record(*r)))
        leaves = [record(*r) for r in own]
        trees[lang] = leaves, *build(leaves)
    root, tops = build([trees[lang][1] for lang in langs])
    want = [
        (lang or "-", one, trees[lang][1], root, tuple(proof + top))
        for lang, top in zip(langs, tops, strict=True)
        for one, proof in zip(trees[lang][0], trees[lang][2], strict=True)
    ]
    assert got == sorted(want)
    assert proven.where(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert proven.where(merkle.fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0


def test_an_empty_table_has_no_leaves(spark):
    table = spark.createDataFrame([], "id long, tree string, leaf string")
    assert merkle.manifest(table, F.col("tree"), F.col("id"), F.col("leaf"), [F.col("id")]).count() == 0


def test_no_stored_row_holds_a_whole_part(spark, monkeypatch):
    kept, store = {}, merkle.stored

    def keep(df, purpose):
        kept[purpose] = store(df, purpose)
        return kept[purpose]

    monkeypatch.setattr(merkle, "stored", keep)
    table = spark.range(600)
    merkle.manifest(table, F.lit("one"), F.col("id"), F.sha2(F.col("id").cast("string"), 256), [F.col("id")])
    assert kept["subtrees"].count() == 600


def test_parts_are_not_hashed_again_by_a_filter(spark, monkeypatch):
    plans, store = {}, merkle.stored

    def keep(df, purpose):
        plans[purpose] = df._jdf.queryExecution().optimizedPlan().toString()
        return store(df, purpose)

    monkeypatch.setattr(merkle, "stored", keep)
    merkle.manifest(spark.range(9), F.lit("one"), F.col("id"), F.sha2(F.col("id").cast("string"), 256), [F.col("id")])
    assert "Generate" in plans["subtrees"] and "Filter (size(" not in plans["subtrees"]
