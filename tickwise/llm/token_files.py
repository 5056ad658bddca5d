"""Token-id files with canonical, length-limited Huffman codes.

Ids are counted over the whole corpus, and frequent ids get short codes. The
lengths alone define the codes, so the code book is a list of (id, length). A
table row holds one document's codes; every ``BLOCK`` ids a checkpoint notes
the bit at which the next block begins. Blocks are decoded independently of
each other, many at a time, with one table look-up per id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm.blocks import map_texts
from tickwise.llm.pieces import PieceEncoder, gather
from tickwise.sources.sinks import new_run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
BLOCK = 256
LONGEST_CODE = 20
_GROUP_IDS = 1 << 18  # ids that are counted, packed or unpacked at a time
_NEW_PIECES = 4096  # pieces that the tokenizer gets at a time


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for symbols that occur ``counts`` times.

    Symbols that never occur get length 0. Packages are merged level by level;
    a symbol's length is the number of levels from which it is taken.
    """
    lengths = np.zeros(len(counts), np.int64)
    symbols = np.flatnonzero(counts)
    if len(symbols) > 1 << longest:
        raise ValueError("too many symbols for this code length")
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    single, levels, packages = counts[symbols].astype(np.float64), [], np.zeros(0)
    for _ in range(longest):
        weights = np.concatenate([single, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(single))
        weights = weights[order]
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(symbols) - 2
    for level in reversed(levels):
        own = int(level[:taken].sum())
        lengths[symbols[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class CodeBook:
    """Canonical codes: shorter ones first, equally long ones by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        sizes = self.lengths[order]
        self.longest = int(sizes.max(initial=1))
        widths = np.int64(1) << (self.longest - sizes)
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = (np.cumsum(widths) - widths) >> (self.longest - sizes)
        self.symbol_at = np.zeros(1 << self.longest, np.uint32)
        self.length_at = np.ones(1 << self.longest, np.uint8)
        used = int(widths.sum())
        self.symbol_at[:used], self.length_at[:used] = np.repeat(order, widths), np.repeat(sizes, widths)

    def pack(self, documents: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        """Codes of each document from a fresh byte on, and its checkpoints."""
        ids = np.concatenate(documents)
        counts = np.array([len(d) for d in documents])
        sizes = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        first = np.concatenate([[0], np.cumsum(counts)])
        bits = np.diff(ends[first])
        octets = -(-bits // 8)
        base = np.cumsum(octets) - octets
        at = ends[:-1] + np.repeat(base * 8 - ends[first[:-1]], counts)
        word, value = at >> 5, self.codes[ids] << (64 - (at & 31) - sizes)
        # Codes never overlap, so the sums of their parts in a word are exact.
        total = int(octets.sum() // 4 + 2)
        words = np.bincount(word, (value >> 32) & 0xFFFFFFFF, total) + np.bincount(word + 1, value & 0xFFFFFFFF, total)
        data = words.astype(np.uint64).astype(">u4").tobytes()
        return [(data[b : b + o], (at[f : f + n : BLOCK] - b * 8).astype("<i8").tobytes())
                for b, o, f, n in zip(base.tolist(), octets.tolist(), first.tolist(), counts.tolist())]

    def unpack(self, documents: list[tuple[bytes, bytes, int]]) -> list[np.ndarray]:
        """Ids of documents given as codes, checkpoints and number of ids."""
        data = np.frombuffer(b"".join(d[0] for d in documents) + b"\0\0\0\0", np.uint8).astype(np.uint32)
        peek = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        octets = np.array([len(d[0]) for d in documents])
        counts = np.array([d[2] for d in documents])
        marks = [np.frombuffer(d[1], "<i8") for d in documents]
        blocks = np.array([len(m) for m in marks])
        at = np.concatenate(marks) + np.repeat((np.cumsum(octets) - octets) * 8, blocks)
        first = np.cumsum(counts) - counts
        nth = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        out = np.repeat(first, blocks) + nth * BLOCK
        size = np.minimum(BLOCK, np.repeat(counts, blocks) - nth * BLOCK)
        order = np.argsort(-size, kind="stable")
        at, out, size = at[order], out[order], size[order]
        ids = np.zeros(int(counts.sum()), np.uint32)
        for step in range(int(size.max(initial=0))):
            n = int(np.searchsorted(-size, -step, side="left"))
            at, out = at[:n], out[:n]
            window = (peek[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)
            ids[out + step] = self.symbol_at[window]
            at = at + self.length_at[window]
        return np.split(ids, np.cumsum(counts)[:-1])


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the English byte-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def piece_encoder(content: str) -> PieceEncoder:
    """Encoder of whole texts by the byte-level tokenizer file with this content."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True  # their strings are ordinary text in a document
    vocabulary = tokenizer.get_vocab()
    octets = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a token has one character for each byte
    octets[list(vocabulary.values())] = [len(t) for t in vocabulary]

    def one_by_one(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        return np.array([i for part in ids for i in part], np.uint32), np.array([len(part) for part in ids], np.int64)

    def words(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words that begin with a space are split alike when they follow each other, so they go as one text."""
        ids = np.array(tokenizer.encode_batch_fast(["".join(new)], add_special_tokens=False)[0].ids, np.uint32)
        ends, reached = np.cumsum([len(w.encode()) for w in new]), np.cumsum(octets[ids])
        last = np.searchsorted(reached, ends)
        if not np.array_equal(reached[last.clip(max=len(ids) - 1)], ends):
            return one_by_one(new)  # the tokenizer knows other letters than Python does
        return ids, np.diff(last + 1, prepend=0)

    def encode(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        word = np.array([p[0] == " " and p[1:].isalpha() for p in new])
        ids, sizes = [], np.zeros(len(new), np.int64)
        order = np.argsort(~word, kind="stable")
        for kind, how in ((order[: word.sum()], words), (order[word.sum() :], one_by_one)):
            for start in range(0, len(kind), _NEW_PIECES):
                part = kind[start : start + _NEW_PIECES]
                found, sizes[part] = how([new[i] for i in part])
                ids.append(found)
        pool = np.concatenate(ids)
        starts = np.zeros(len(new), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return gather(pool, starts, sizes), sizes

    return PieceEncoder(encode)


def tokenize(docs: DataFrame, tokenizer: str, end: int = END_OF_DOCUMENT) -> DataFrame:
    """doc_id and ids (little-endian 32-bit) of every row, the end id appended; null texts count as empty."""
    def encode(columns: list[list], texts: list[bytes | None]) -> dict:
        ids, counts = piece_encoder(tokenizer).ids([(t or b"").decode() for t in texts])
        parts = np.split(ids, np.cumsum(counts)[:-1])
        return {"doc_id": columns[0], "ids": [np.append(p, end).astype("<u4").tobytes() for p in parts]}

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return map_texts(docs, ["doc_id", "text"], f"doc_id {kind}, ids binary", encode)


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in ``tokens``; the driver gets one row per id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            documents = [np.frombuffer(b, "<u4") for b in batch.column(0).to_pylist()]
            for a, b in _groups([len(d) for d in documents]):
                part = np.bincount(np.concatenate(documents[a:b]), minlength=len(total))
                part[: len(total)] += total
                total = part
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


def write_token_files(tokens: DataFrame, folder: str) -> None:
    """Write ``tokens`` (doc_id, ids) to ``folder`` in ascending order of doc_id.

    ``codes`` has one row per document, and its column ``part`` numbers ranges of
    doc_id; ``book`` lists ids and code lengths. Null ids come first.
    """
    spark = tokens.sparkSession
    lengths = code_lengths(count_ids(tokens))
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, length int").coalesce(1).write.parquet(f"{folder}/book")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = CodeBook(lengths)
        for batch in batches:
            documents = [np.frombuffer(b, "<u4") for b in batch.column(1).to_pylist()]
            for a, b in _groups([len(d) for d in documents]):
                packed = book.pack(documents[a:b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array([len(d) for d in documents[a:b]], pa.int64()),
                     pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary())],
                    ["doc_id", "n_tokens", "codes", "checkpoints"])

    kind = tokens.select("doc_id").schema[0].dataType.simpleString()
    packed = tokens.select("doc_id", "ids").mapInArrow(pack, f"doc_id {kind}, n_tokens long, codes binary, checkpoints binary")
    (packed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "codes")
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/codes"))


def _groups(sizes: list[int]) -> Iterator[tuple[int, int]]:
    start, held = 0, 0
    for i, n in enumerate(sizes):
        if i > start and held + n > _GROUP_IDS:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(sizes):
        yield start, len(sizes)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: doc_id, part and ids (little-endian 32-bit)."""
    book = spark.read.parquet(f"{folder}/book").collect()
    lengths = np.zeros(max((r.id for r in book), default=0) + 1, np.int64)
    for r in book:
        lengths[r.id] = r.length

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = CodeBook(lengths)
        for batch in batches:
            codes, marks, counts = (batch.column(i).to_pylist() for i in (2, 3, 4))
            for a, b in _groups(counts):
                ids = book.unpack(list(zip(codes[a:b], marks[a:b], counts[a:b])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], batch.column(1)[a:b], pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())],
                    ["doc_id", "part", "ids"])

    rows = spark.read.parquet(f"{folder}/codes").select("doc_id", "part", "codes", "checkpoints", "n_tokens")
    kind = rows.select("doc_id").schema[0].dataType.simpleString()
    return rows.mapInArrow(unpack, f"doc_id {kind}, part int, ids binary")


def token_positions(tokens: DataFrame, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of documents read from ``folder``.

    Running totals are taken within each part of the files; the totals of the
    parts, one row each, shift them. Those come from the noted sizes, so that
    the codes are read once.
    """
    small = tokens.select("doc_id", "part", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = tokens.sparkSession.read.parquet(f"{folder}/codes")
    shifts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    within = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    placed = small.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return placed.join(shifts, "part").select("doc_id", (F.col("shift") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize ``docs``, write token files to a new run folder, and describe what is read back."""
    spark = docs.sparkSession
    folder = new_run_folder(spark, "token_files")
    tokenize(docs, tokenizer).write.option("compression", "zstd").parquet(f"{folder}/ids")
    write_token_files(spark.read.parquet(f"{folder}/ids"), folder)
    return token_positions(read_token_files(spark, folder), folder)
