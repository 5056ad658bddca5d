"""Mixes the documents of several sources to given weights.

The words of a source, document after document, are cut into blocks of equal
size. Sainte-Laguë apportionment deals the blocks of the mix to the sources: each
next block goes to the source with the highest quotient of its target and twice
the blocks it has, plus one. A shard is a run of this sequence, so that every
shard comes as close to the weights as whole blocks allow. Which blocks fill a
source's places is settled by a seeded permutation; once all have been taken, the
next pass begins.

The permutation and the quotas are small formulas, so each document works out by
itself which of its words are in the mix.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.blocks import WHITE, map_texts, mix
from tickwise.sources.sinks import new_run_folder

BLOCK_WORDS = 32
SHARDS = 64
MOST_PASSES = 2
# Documents whose places in a source are worked out in one task.
_GROUP = 1 << 12
_ROUNDS = 4


def count_words(texts: list[bytes | None]) -> list[int]:
    """Number of words, parted by ASCII white space, in each text; null has none."""
    counts = []
    for text in texts:
        inside = ~WHITE[np.frombuffer(text or b"", np.uint8)]
        counts.append(int(np.count_nonzero(inside[1:] & ~inside[:-1])) + int(inside[:1].sum()))
    return counts


def fill_targets(sizes: list[int], weights: list[float], share: float, most: float = MOST_PASSES) -> list[float]:
    """Words to take from each source: ``share`` of all words, by weight.

    No source gives more than ``most`` times its size; what others would give
    beyond that is shared by weight among those that have words left.
    """
    left, targets, still = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while still:
        level = left / sum(weights[i] for i in still)
        over = {i for i in still if weights[i] * level > most * sizes[i]}
        if not over:
            for i in still:
                targets[i] = weights[i] * level
            break
        for i in over:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        still -= over
    return targets


def apportion(wanted: list[float], limits: list[int], seats: int) -> list[int]:
    """The first ``seats`` awards by Sainte-Laguë, with at most ``limits`` for each; earlier entries win ties.

    More seats never take one away. All awards above some quotient are counted
    at once; the few that are left are dealt one by one.
    """
    seats = min(seats, sum(n for n, w in zip(limits, wanted) if w > 0))

    def above(quotient: float) -> list[int]:
        return [min(n, int((w / quotient + 1) / 2)) for w, n in zip(wanted, limits)]

    low, high = 0.0, 2 * max(wanted, default=0) + 1
    for _ in range(200):
        middle = (low + high) / 2
        if not low < middle < high:
            break
        low, high = (low, middle) if sum(above(middle)) <= seats else (middle, high)
    dealt = above(high * (1 + 1e-9))  # clear of rounding, so that ties are left for the queue
    queue = [(-w / (2 * n + 1), i) for i, (w, n) in enumerate(zip(wanted, dealt)) if w > 0 and n < limits[i]]
    heapq.heapify(queue)
    for _ in range(seats - sum(dealt)):
        _, i = heapq.heappop(queue)
        dealt[i] += 1
        if dealt[i] < limits[i]:
            heapq.heappush(queue, (-wanted[i] / (2 * dealt[i] + 1), i))
    return dealt


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of range(size), chosen by ``key``, at ``places``.

    A Feistel network permutes the next power of four; values outside the range
    go through it again until they fall inside.
    """
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)

    def shuffled(x: np.ndarray) -> np.ndarray:
        a, b = x >> half, x & mask
        for r in range(_ROUNDS):
            a, b = b, a ^ mix(b + np.uint64((key * 0x9E3779B9 + r * 0x85EBCA6B + 1) & (1 << 62) - 1)) & mask
        return a << half | b

    out = shuffled(places.astype(np.uint64))
    while (outside := np.flatnonzero(out >= size)).size:
        out[outside] = shuffled(out[outside])
    return out.astype(np.int64)


class SourceMix:
    """What the mix takes from one source of ``size`` words."""

    def __init__(self, size: int, target: float, key: int, block_words: int):
        self.size, self.target, self.key = size, target, key
        # Blocks of a source differ by one word at most, so that together they are all of it.
        self.blocks = max(1, round(size / block_words)) if size else 0
        self.wanted = target * self.blocks / size if size else 0.0
        self.ends: list[int] = []  # blocks taken up to the end of each shard

    def edge(self, block: np.ndarray) -> np.ndarray:
        """First word of a block; the first blocks have the words that are left over."""
        words, more = divmod(self.size, self.blocks)
        return block * words + np.minimum(block, more)

    def block_of(self, word: np.ndarray) -> np.ndarray:
        words, more = divmod(self.size, self.blocks)
        return np.where(word < more * (words + 1), word // (words + 1), more + (word - more * (words + 1)) // max(words, 1))

    def spans(self, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, shard, first word and end word of each part that is taken of some documents.

        They have ``size`` words each, from word ``start`` of the source on.
        """
        taken, some = self.ends[-1] if self.ends else 0, np.flatnonzero(size)
        if not taken or not some.size:
            return (np.zeros(0, np.int64),) * 4
        first = self.block_of(start[some])
        n = self.block_of(start[some] + size[some] - 1) - first + 1
        document = np.repeat(some, n)
        block = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)
        rank = permuted(block, self.blocks, self.key)
        passes = [np.flatnonzero(rank < taken - p * self.blocks) for p in range(-(-taken // self.blocks))]
        at = np.concatenate(passes)
        award = rank[at] + np.repeat(np.arange(len(passes)) * self.blocks, [len(p) for p in passes])
        document, block = document[at], block[at]
        begin = (self.edge(block) - start[document]).clip(0)
        end = np.minimum(self.edge(block + 1) - start[document], size[document])
        return document, np.searchsorted(self.ends, award, side="right"), begin, end


def plan_mix(
    sizes: dict[str | None, int], weights: dict[str | None, float], share: float, seed: int,
    block_words: int = BLOCK_WORDS, shards: int = SHARDS, most: int = MOST_PASSES,
) -> dict[str | None, SourceMix]:
    """Quotas of every source in every shard."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = fill_targets([sizes[s] for s in names], [weights[s] for s in names], share, most)
    plan = {s: SourceMix(sizes[s], t, seed * 1_000_003 + i, block_words) for i, (s, t) in enumerate(zip(names, targets))}
    wanted, limits = [plan[s].wanted for s in names], [most * plan[s].blocks for s in names]
    total = round(sum(wanted))
    for shard in range(1, shards + 1):
        for s, n in zip(names, apportion(wanted, limits, total * shard // shards)):
            plan[s].ends.append(n)
    return plan


def _source_key(source: str) -> Column:
    return F.coalesce(F.concat(F.lit("1"), F.col(source).cast("string")), F.lit("0"))


def mix_sources(docs: DataFrame, weigh, share: float, seed: int = 0, **settings) -> DataFrame:
    """Which words of every document (doc_id, source, text) a weighted mix takes.

    ``weigh`` is given the list of sources, in code point order with null last,
    and returns their weights, all above 0. The mix has ``share`` times as many
    words as ``docs``; see :func:`plan_mix` for the settings. A source is a part
    of the mix's recipe, so one row for each reaches Spark's driver.

    Returns one row for each row of ``docs``: doc_id, source, size (words), source_size, target
    (words wanted from the source) and spans (shard, start, end) of words taken; a
    span may occur twice. Null and empty texts have no words. The result depends on
    the rows alone, not on their order or partitions. Rows without a doc_id, or that
    repeat one, are mixed like others.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "mixing")
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    map_texts(docs.select("doc_id", _source_key("source").alias("source"), "text"), ["doc_id", "source", "text"],
              f"doc_id {kind}, source string, size long",
              lambda columns, texts: {"doc_id": columns[0], "source": columns[1], "size": count_words(texts)},
              ).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    found = {r.source[1:] if r.source[0] == "1" else None: r for r in rows.groupBy("source").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    plan = plan_mix({s: found[s].size for s in names}, dict(zip(names, weigh(names))), share, seed, **settings)

    # A document's place in its source: documents are dealt to groups by a hash, whose totals are summed first.
    groups = 1 + sum(r.n for r in found.values()) // _GROUP
    dealt = rows.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(groups)))
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("source", "group").agg(F.sum("size").alias("n")).select(
        "source", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "group").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.join(starts, ["source", "group"]).select(
        "doc_id", "source", "size", (F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("start"))

    def take(batches):
        for batch in batches:
            ids, sources, sizes, begins = (batch.column(i) for i in range(4))
            sources = [s[1:] if s[0] == "1" else None for s in sources.to_pylist()]
            members = defaultdict(list)
            for i, s in enumerate(sources):
                members[s].append(i)
            parts = [(np.zeros(0, np.int64),) * 4]
            for s, rows in members.items():
                document, *rest = plan[s].spans(begins.to_numpy()[rows], sizes.to_numpy()[rows])
                parts.append((np.array(rows)[document], *rest))
            document, shard, begin, end = (np.concatenate(c) for c in zip(*parts))
            order = np.lexsort((begin, document))
            ends = np.searchsorted(document[order], np.arange(len(sources) + 1)).astype(np.int32)
            structs = pa.StructArray.from_arrays(
                [pa.array(shard[order].astype(np.int32)), pa.array(begin[order]), pa.array(end[order])], ["shard", "start", "end"])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sources, pa.string()), sizes, pa.array([plan[s].size for s in sources], pa.int64()),
                 pa.array([plan[s].target for s in sources], pa.float64()), pa.ListArray.from_arrays(pa.array(ends), structs)],
                ["doc_id", "source", "size", "source_size", "target", "spans"])

    return placed.mapInArrow(take, f"doc_id {kind}, source string, size long, source_size long, target double, "
                                   "spans array<struct<shard:int,start:long,end:long>>")
