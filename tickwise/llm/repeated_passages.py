"""Removal of long passages that occur more than once in a corpus.

A passage counts as repeated when a string of ``LENGTH`` bytes also starts
somewhere else. The texts are parsed into phrases at positions that a hash of
the next few bytes picks, so that equal strings are cut at equal places. A
string belongs to the cut that has the smallest hash near its start. Only cuts
that are followed by the same text elsewhere go on; whole phrases that recur
with all their surroundings are settled by their digest, and just the distinct
surroundings that remain are compared byte string by byte string. One task
compares those of a rare cut. Those of a common cut grow with the corpus, so
all tasks share them: its strings are split into ever smaller ranges, and only
ranges that are partly repeated are split again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.blocks import map_texts, mix, prefix_sums, span_hashes
from tickwise.sources.sinks import new_run_folder

LENGTH = 400
_GRAM = 16  # bytes that decide about a cut
_REACH = 192  # a string's cut lies among its first so many positions
_COMMON = LENGTH - _REACH  # bytes from a cut on that all of its strings hold
_PLACE_BITS = np.uint64(30)
_TOGETHER = 1000  # distinct surroundings of a cut that one task may compare
_WIDTHS = (48, 12, 3, 1)  # starts in a range of strings, each time it is split


def cut_positions(data: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Where the cut of every string of ``data`` lies; ``sums`` are the prefix sums of ``data``."""
    last = len(data) - LENGTH
    at = np.arange(len(data) - _GRAM + 1)
    place = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    least = span_hashes(sums, at, at + _GRAM) & ~place | at.astype(np.uint64)
    width = 1
    while width * 2 <= _REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = _REACH - width
    return (np.minimum(least[: last + 1], least[rest : rest + last + 1]) & place).astype(np.int64)


def phrases(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the strings of every cut, and digests of their common part and of all they cover."""
    last = len(data) - LENGTH
    if last < 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    sums = prefix_sums(data)
    cut = cut_positions(data, sums)
    first = np.flatnonzero(np.diff(cut, prepend=-1))
    final = np.append(first[1:] - 1, last)
    cut = cut[first]
    common = span_hashes(sums, cut, cut + _COMMON)
    whole = mix(span_hashes(sums, first, final + LENGTH) + (cut - first).astype(np.uint64))
    return first, final, common.view(np.int64), whole.view(np.int64)


def string_hashes(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string in ``contexts``, the number of its context, its start there and its hash."""
    data = np.frombuffer(b"".join(contexts), np.uint8)
    sizes = np.array([len(c) - LENGTH + 1 for c in contexts])
    begins = np.cumsum([0, *map(len, contexts[:-1])])
    owner = np.repeat(np.arange(len(contexts)), sizes)
    offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = begins[owner] + offset
    return owner, offset, span_hashes(prefix_sums(data), starts, starts + LENGTH)


def repeated_strings(contexts: list[bytes]) -> list[list[tuple[int, int]]]:
    """For distinct surroundings of one cut, the ranges of starts whose strings occur in another of them."""
    owner, offset, hashes = string_hashes(contexts)
    _, which, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    again = np.flatnonzero(seen[which] > 1)
    out: list[list[tuple[int, int]]] = [[] for _ in contexts]
    for run in np.split(again, np.flatnonzero((np.diff(again) > 1) | (np.diff(owner[again]) > 0)) + 1):
        if len(run):
            out[owner[run[0]]].append((int(offset[run[0]]), int(offset[run[-1]])))
    return out


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the surroundings of each cut; rows of a cut follow one another and may span batches."""
    key, names, contexts = None, [], []

    def close() -> pa.RecordBatch:
        found = list(zip(names, repeated_strings(contexts))) if len(names) > 1 else []
        rows = [(key, name, a, b) for name, runs in found for a, b in runs]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)], ["common", "whole", "a", "b"])

    for batch in batches:
        for common, whole, context in zip(*(c.to_pylist() for c in batch.columns)):
            if common != key:
                yield close()
                key, names, contexts = common, [], []
            names.append(whole)
            contexts.append(context)
    yield close()


def _narrowed(contexts: DataFrame, folder: str) -> DataFrame:
    """What :func:`_compared` finds, without a task that holds all surroundings of a cut.

    Strings are grouped by their distance to the cut. All strings of a range
    share a core of bytes. A range whose core occurs once holds no repeated
    string; one that occurs again as a whole is repeated throughout. Where only
    the core recurs, the range is split, down to single strings.
    """
    spark, found = contexts.sparkSession, []
    parts = contexts.select("common", "whole", F.lit(0).alias("at"), "lead", F.col("context").alias("piece"))
    for width in _WIDTHS:
        last = F.octet_length("piece") - LENGTH
        ranges = F.sequence(F.floor((F.col("lead") - last) / width).cast("int"), F.floor(F.col("lead") / width).cast("int"))
        split = parts.withColumn("range", F.explode(ranges))
        near = F.col("lead") - F.col("range") * width  # the start next to the cut, were the range complete
        a, b = F.greatest(F.lit(0), near - (width - 1)), F.least(last, near)
        split = split.select(
            "common", "whole", (F.col("at") + a).alias("at"), (F.col("lead") - a).alias("lead"),
            F.substring("piece", a + 1, b - a + LENGTH).alias("piece"),
            F.xxhash64(F.substring("piece", near + 1, F.lit(LENGTH + 1 - width)), "range").alias("core"))
        split.withColumn("all", F.xxhash64("piece", "lead")).write.parquet(f"{folder}/split{width}")
        split = spark.read.parquet(f"{folder}/split{width}")
        split.groupBy("core", "all").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("common", "whole", "at", "lead", "piece")).alias("one"),
        ).write.parquet(f"{folder}/ranges{width}")
        kinds = spark.read.parquet(f"{folder}/ranges{width}")
        found.append(split.join(kinds.where("n > 1").select("core", "all"), ["core", "all"]).select(
            "common", "whole", F.col("at").alias("a"), (F.col("at") + F.octet_length("piece") - LENGTH).alias("b")))
        partly = kinds.groupBy("core").agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("kinds")).where("least = 1 and kinds > 1")
        parts = kinds.join(partly.select("core"), "core").select("one.*")
    return reduce(DataFrame.union, found)


def covered(marks: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the ranges of starts in ``marks`` cover."""
    runs: list[list[int]] = []
    for a, b in sorted((m["a"], m["b"] + LENGTH) for m in marks or []):
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(b, runs[-1][1])
        else:
            runs.append([a, b])
    return [(a, b) for a, b in runs]


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Where repeated strings start: doc_id, seal (a hash of the text) and marks, an array of a and b.

    Documents without any are left out. All strings from a to b, both
    included, also start elsewhere.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "repeated_passages")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("seal"), "text")

    def parse(columns: list[list], texts: list[bytes | None]) -> dict:
        parts = [phrases(np.frombuffer(t or b"", np.uint8)) for t in texts]
        return {"doc_id": columns[0], "seal": columns[1]} | {n: [p[k] for p in parts] for k, n in enumerate(("a", "b", "common", "whole"))}

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    map_texts(keyed, ["doc_id", "seal", "text"],
              f"doc_id {kind}, seal long, a array<int>, b array<int>, common array<long>, whole array<long>", parse).write.parquet(f"{folder}/parse")
    cuts = spark.read.parquet(f"{folder}/parse").select("doc_id", "seal", F.explode(F.arrays_zip("a", "b", "common", "whole")).alias("c")).select("doc_id", "seal", "c.*")
    again = cuts.groupBy("common").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    # Written first, like the other tables by cut, so that Spark can split the join where a cut is very common.
    again.select("common", (F.col("low") != F.col("high")).alias("mixed")).write.parquet(f"{folder}/again")
    cuts.join(spark.read.parquet(f"{folder}/again"), "common").write.parquet(f"{folder}/repeated")
    cuts = spark.read.parquet(f"{folder}/repeated")

    kinds = cuts.where("mixed").groupBy("common", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "seal", "a", "b")).alias("at"))
    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    open_cuts = kinds.groupBy("common").agg(F.min("n").alias("least"), (F.count(F.lit(1)) > _TOGETHER).alias("many")).where("least = 1")
    open_cuts.select("common", "many").write.parquet(f"{folder}/open")
    wanted = kinds.join(spark.read.parquet(f"{folder}/open"), "common").groupBy("at.doc_id", "at.seal").agg(
        F.collect_list(F.struct("common", "whole", "many", "at.a", "at.b")).alias("cuts"))

    def lead(piece: bytes) -> int:
        """Bytes before the cut that all strings of ``piece`` belong to."""
        data = np.frombuffer(piece, np.uint8)
        return int(cut_positions(data, prefix_sums(data))[0])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                pieces = [text[c["a"] : c["b"] + LENGTH] for c in cuts]
                yield pa.RecordBatch.from_arrays([
                    pa.array([c["common"] for c in cuts], pa.int64()), pa.array([c["whole"] for c in cuts], pa.int64()),
                    pa.array([lead(p) if c["many"] else None for c, p in zip(cuts, pieces)], pa.int32()),
                    pa.array(pieces, pa.binary())], ["common", "whole", "lead", "context"])

    same = keyed.alias("d").join(wanted.alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.seal") == F.col("w.seal")))
    contexts = same.select("text", "cuts").mapInArrow(cut_out, "common long, whole long, lead int, context binary")
    contexts.dropDuplicates(["common", "whole"]).write.parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")
    few = contexts.where("lead is null").select("common", "whole", "context").repartition("common").sortWithinPartitions("common")
    found = few.mapInArrow(_compared, "common long, whole long, a long, b long").union(_narrowed(contexts.where("lead is not null"), folder))

    settled = cuts.where("not mixed").select("doc_id", "seal", "a", "b")
    mixed = cuts.where("mixed").select("doc_id", "seal", "a", "b", "common", "whole")
    settled = settled.union(mixed.join(kinds.where("n > 1").select("common", "whole"), ["common", "whole"]).select("doc_id", "seal", "a", "b"))
    rest = mixed.withColumnsRenamed({"a": "from", "b": "to"}).join(found, ["common", "whole"]).select(
        "doc_id", "seal", (F.col("from") + F.col("a")).cast("int").alias("a"), (F.col("from") + F.col("b")).cast("int").alias("b"))
    return settled.union(rest).groupBy("doc_id", "seal").agg(F.collect_list(F.struct("a", "b")).alias("marks"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` without its repeated passages, first occurrences included.

    Returns doc_id, n_bytes, spans (removed runs of bytes, as start and end)
    and kept (the remaining bytes). Null and short texts lose nothing. Rows
    that are repeated as a whole are judged as separate texts.
    """
    marks = repeated_ranges(docs).alias("m")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("seal"), "text").alias("d")
    marked = keyed.join(marks, F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d.seal") == F.col("m.seal")), "left").select("d.doc_id", "marks", "text")

    def cut(columns: list[list], texts: list[bytes | None]) -> dict:
        spans = [covered(m) for m in columns[1]]
        kept = [b"".join((t or b"")[a:b] for a, b in zip([0, *(e for _, e in s)], [*(b for b, _ in s), len(t or b"")])) for t, s in zip(texts, spans)]
        return {"doc_id": columns[0], "n_bytes": [len(t or b"") for t in texts],
                "spans": [[{"start": a, "end": b} for a, b in s] for s in spans], "kept": kept}

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return map_texts(marked, ["doc_id", "marks", "text"], f"doc_id {kind}, n_bytes long, spans array<struct<start:int, end:int>>, kept binary", cut)


def removal_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of :func:`without_repeats`."""
    return without_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
