"""Near-duplicate groups by min-max hashing.

Each document is the set of its five-word shingles. Every permutation of the
shingles yields two signature values, its minimum and its maximum, so half as
many hashes are evaluated as with minima alone. Documents that agree in a band
of values become candidates, as do short ones that share a large enough part of
their sets; that finds every pair of short documents. Candidates are never paired off in the shuffle:
each bucket sends its members to its smallest document, where their full sets
are compared, and only the links that hold a group together come back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.blocks import WHITE, hashed_words, map_texts, mix
from tickwise.sources.sinks import new_run_folder

SHINGLE = 5
BANDS, ROWS = 28, 4  # a pair with similarity 0.75 shares no band in 2 to 5 of 100,000 cases, if one set isn't small
LEAST_PERCENT = 75
SMALL = 11  # shingles of a small set; it has at most 67 parts that a near duplicate can share
# Shingles that are compared in one task; a document counts as _LEAST_WEIGHT at least.
_BLOCK_WEIGHT, _LEAST_WEIGHT = 4 << 20, 2048

_rng = np.random.default_rng(20240609)
_PLACE = _rng.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _rng.integers(1, 1 << 63, BANDS * ROWS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROWS = _rng.integers(1, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words, begins = hashed_words(texts, ~WHITE)
    padded = np.concatenate([words, np.zeros(SHINGLE - 1, np.uint64)])
    full = mix(sum(padded[k : len(words) + k] * _PLACE[k] for k in range(SHINGLE)))
    out = []
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if 0 < b - a < SHINGLE:
            out.append(mix((words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.unique(full[a : max(a, b - SHINGLE + 1)]))
    return out


def min_max_bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature of a set that isn't empty."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(_FACTORS), np.uint64)
    for at in range(0, len(shingles), 4096):
        hashes = np.multiply.outer(_FACTORS, shingles[at : at + 4096])
        low, high = np.minimum(low, hashes.min(axis=1)), np.maximum(high, hashes.max(axis=1))
    values = np.stack([low, high], axis=1).reshape(BANDS, ROWS)
    return mix((values * _ROWS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


@cache
def _parts(n: int) -> np.ndarray:
    """Rows of 0 and 1 that pick every part of ``n`` shingles with at least LEAST_PERCENT of them."""
    left_out = [c for k in range(n * (100 - LEAST_PERCENT) // 100 + 1) for c in combinations(range(n), k)]
    picked = np.ones((len(left_out), n), np.uint64)
    for row, c in zip(picked, left_out):
        row[list(c)] = 0
    return picked


def candidate_keys(shingles: np.ndarray) -> np.ndarray:
    """The bands of a set that isn't empty and, if it is small, hashes of its large parts.

    What two near duplicates have in common is such a part of both.
    """
    bands = min_max_bands(shingles)
    if len(shingles) > SMALL:
        return bands
    parts = (_parts(len(shingles)) * shingles).sum(axis=1, dtype=np.uint64)
    return np.concatenate([bands, mix(parts + np.uint64(BANDS)).view(np.int64)])


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (a digest of the whole set) and bands (its candidate keys) of every row."""
    def sketch(columns: list[list], texts: list[bytes | None]) -> dict:
        sets = shingle_sets(texts)
        return {
            "doc_id": columns[0], "n_shingles": [len(s) for s in sets],
            "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "bands": [candidate_keys(s) if len(s) else None for s in sets],
        }

    return map_texts(docs, ["doc_id", "text"], "doc_id long, n_shingles long, set_id binary, bands array<long>", sketch)


def linked_groups(ids: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """(smallest id of the group, id) for sets that are linked, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    place = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)[shared[column]]
    column = place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (4 << 20) // len(sets))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    near = 100 * common >= LEAST_PERCENT * (sizes[:, None] + sizes - common)
    left = np.ones(len(sets), bool)
    for i in np.argsort(ids):
        if left[i]:
            left[i], todo = False, [i]
            while todo:
                more = np.flatnonzero(near[todo].any(axis=0) & left)
                left[more], todo = False, more.tolist()
                yield from ((int(ids[i]), int(ids[j])) for j in more)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within runs of rows that share a group; a run may span batches."""
    group, ids, sets = None, [], []

    def close() -> pa.RecordBatch:
        found = list(linked_groups(np.array(ids), sets)) if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (1, 0)], ["a", "b"])

    for batch in batches:
        for key, doc, shingles in zip(*(c.to_pylist() for c in batch.columns)):
            if key != group:
                yield close()
                group, ids, sets = key, [], []
            ids.append(doc)
            sets.append(np.frombuffer(shingles, np.uint64))
    yield close()


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node reaches: node, root.

    ``links`` has a and b with a > b. Each round hangs the larger neighbours of
    every node, then the smaller ones, on the smallest neighbour, until every
    group is a star. Rounds are written to ``folder``, so a lost executor costs
    no more than the current one.
    """
    spark, done, step = links.sparkSession, None, 0
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        state = tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == done:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        done, step = state, step + 1
        both = links.union(links.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = (large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For every document, the smallest doc_id it is linked to through near duplicates.

    ``docs`` has doc_id and text; other columns are ignored. Two documents are
    linked when their shingle sets share at least 75 percent of their union,
    counted on the full sets. Null and empty texts are linked with nothing.
    Documents with equal sets are compared once; rows that repeat a doc_id are
    returned one by one. A null doc_id never stands for a group.

    Returns doc_id, n_shingles, component_id and kept.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near_dedup")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches(docs).write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")
    # Equal sets have equal bands, so any row's will do.
    classes = sketched.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles"))
    classes.where(F.col("doc_id").isNotNull()).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    banded = classes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = banded.join(buckets, "band").select("hub", "doc_id", "n_shingles").distinct()
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    weight = F.greatest("n_shingles", F.lit(_LEAST_WEIGHT))
    blocks = members.groupBy("hub").agg(F.ceil(F.sum(weight) / _BLOCK_WEIGHT).cast("int").alias("blocks"))
    # Every two blocks of a large group meet in a task of their own.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    meetings = F.when(F.col("blocks") == 1, F.array(F.lit("0"))).otherwise(F.transform(
        F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array(own)),
        lambda other: F.concat_ws("-", F.least(own, other), F.greatest(own, other))))
    places = members.join(blocks, "hub").select("doc_id", F.explode(meetings).alias("pair"), "hub").select(
        "doc_id", F.xxhash64("hub", "pair").alias("task")).groupBy("doc_id").agg(F.collect_list("task").alias("tasks"))

    def read(columns: list[list], texts: list[bytes | None]) -> dict:
        return {"doc_id": columns[0], "tasks": columns[1], "shingles": [s.tobytes() for s in shingle_sets(texts)]}

    wanted = map_texts(docs.join(places.hint("merge"), "doc_id"), ["doc_id", "tasks", "text"], "doc_id long, tasks array<long>, shingles binary", read)
    compared = wanted.select(F.explode("tasks").alias("task"), "doc_id", "shingles").repartition("task").sortWithinPartitions("task")
    roots = components(compared.mapInArrow(_links, "a long, b long").distinct(), f"{folder}/links")

    known = classes.select("set_id", F.col("doc_id").alias("node")).join(roots, "node", "left").select(
        "set_id", F.coalesce("root", "node").alias("component_id"))
    found = sketched.select("doc_id", "n_shingles", "set_id").join(known, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are the smallest doc_id of their group.

    Rows without a doc_id stay, as do all rows of a doc_id that stays.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
