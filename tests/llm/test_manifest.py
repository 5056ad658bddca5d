"""Merkle manifests against trees built level by level in plain Python. All rows are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tickwise.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of ``leaves`` and the siblings of each on the way up."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(places):
            paths[i] += level[place ^ 1 : (place ^ 1) + 1]
            places[i] = place >> 1
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    def leaf(row: tuple) -> str:
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = {v: sorted((r for r in rows if r[1] == v), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for v in langs}
    trees = {v: tree([leaf(r) for r in group]) for v, group in groups.items()}
    root, above = tree([trees[v][0] for v in langs])
    return sorted((str(r[0]), leaf(r), trees[v][0], root, "".join(path + further))
                  for v, further in zip(langs, above) for r, path in zip(groups[v], trees[v][1]))


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_matches_plain_trees(spark, levels):
    # Few levels put several blocks on top of each other, as large tables have them.
    rows = [(i, ["en", "en", "en", "é", "z"][i % 5], "text " * (i % 3)) for i in range(45)]
    rows += [(100, None, None), (None, "en", "x"), (None, "en", "y"), (7, "en", "again"), (7, "en", "again"), (101, "", "alone"), (102, "long", "w" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns({"tree": F.lit(1), "pos": F.lit("p"), "root": F.lit(0)})
    leaves = docs.repartition(3).withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    proofs = merkle.manifest(leaves, "lang", "doc_id", levels).withColumn("found", merkle.proven_root(F.col("leaf"), F.col("siblings"), F.col("path")))
    got = proofs.collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.siblings.hex()) for r in got) == expected(rows)
    assert all(r.found == r.root for r in got)
    changed = proofs.select(merkle.proven_root(F.sha2(F.lit("other"), 256), F.col("siblings"), F.col("path")).alias("found"), "root")
    assert changed.where("found = root").count() == 0


def test_single_row_and_empty_table(spark):
    leaves = spark.createDataFrame([(1, "en", "ab" * 32)], "doc_id long, lang string, leaf string")
    only = merkle.manifest(leaves, "lang", "doc_id").first()
    assert (only.root, only.subroot, bytes(only.siblings)) == ("ab" * 32, "ab" * 32, b"")
    assert merkle.manifest(leaves.limit(0), "lang", "doc_id").count() == 0
