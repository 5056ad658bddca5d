"""Aligns the tokens that two tokenizers make of the same text.

Tokens of both are byte ranges of one text, so a token of one overlaps some of
the other. Tokens that overlap, directly or through others, form a group: the
smallest stretches that both tokenizers cut out alike. Groups are found by
pointer jumping: every token points to the overlapping token that reaches
farthest to the right, and then to that one's own target, over and over. After a
few rounds all tokens of a group point to its last one, which labels the group.

How often two ids are linked is counted over the whole corpus. Documents are
kept in blocks that note their distinct pairs once, so that a pair is looked up
once for a block, not once for each of its links.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm.blocks import block_bounds
from tickwise.llm.pieces import PieceEncoder, split_before_spaces
from tickwise.llm.token_files import piece_encoder
from tickwise.sources.sinks import new_run_folder

PIECE_MODEL = "piece_bpe_32k.model"
# Ids of the first tokenizer that are aligned at once, in bytes; a longer text is aligned by itself.
_ALIGNED_BYTES = 1 << 18
_SPACE_MARK = "▁"
_ROWS = "doc_id {0}, block long, a binary, b binary, pairs binary, counts binary"


def read_piece_model(path: str | None = None) -> bytes:
    """The SentencePiece model at ``path``, by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as f:
        return f.read()


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; all other bytes, in
    order, are the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Both tokenizers, and the number of bytes of each of their tokens."""

    def __init__(self, byte_level: str, piece_model: bytes):
        self.encode_a = piece_encoder(byte_level)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = (self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size()))
        if any(_SPACE_MARK in name.lstrip(_SPACE_MARK) for name in names):
            raise ValueError("the model has pieces that span words, so words can't be encoded one by one")
        self.encode_b = PieceEncoder(self._encode_words, split_before_spaces)
        vocabulary, alphabet = Tokenizer.from_str(byte_level).get_vocab(), byte_level_alphabet()
        names = {i: t for t, i in vocabulary.items()}
        self.bytes_a = [bytes(alphabet.get(c, 0x3F) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.bytes_b = [self._piece(i) for i in range(self.pieces.get_piece_size())]
        self.sizes_a = np.array([len(t) for t in self.bytes_a])
        self.sizes_b = np.array([len(t) for t in self.bytes_b])

    def _piece(self, i: int) -> bytes:
        name = self.pieces.id_to_piece(i)
        return bytes([int(name[3:-1], 16)]) if self.pieces.is_byte(i) else name.replace(_SPACE_MARK, " ").encode()

    def _encode_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words with the spaces before them, the first of which the model adds by itself."""
        ids = self.pieces.encode([w[1:] for w in new], num_threads=1)
        # The model adds no space to an empty text.
        ids = [found or [self.pieces.piece_to_id(_SPACE_MARK)] for found in ids]
        return np.array([i for part in ids for i in part], np.uint32), np.array([len(part) for part in ids], np.int64)

    def encode(self, texts: list[bytes | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers for each text after a space; none where either doesn't give back its bytes."""
        out = []
        for start, end in block_bounds(texts, 1 << 20):
            part = texts[start:end]
            words = [" " + t.decode() if t else "" for t in part]
            sides = [np.split(ids, np.cumsum(counts)[:-1]) for ids, counts in (self.encode_a.ids(words), self.encode_b.ids(words))]
            for text, a, b in zip(part, *sides):
                whole = b" " + text if text else b""
                kept = all(b"".join(map(table.__getitem__, ids.tolist())) == whole for table, ids in ((self.bytes_b, b), (self.bytes_a, a)))
                out.append((a, b) if kept else (a[:0], b[:0]))
        return out


@lru_cache(maxsize=1)
def _token_pair(byte_level: str, piece_model: bytes) -> TokenPair:
    return TokenPair(byte_level, piece_model)


def token_sizes(byte_level: str, piece_model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Number of bytes of each token of both tokenizers."""
    both = _token_pair(byte_level, piece_model)
    return both.sizes_a, both.sizes_b


def id_type(sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.dtype:
    """How ids are stored: in 2 bytes if both vocabularies allow it, in 4 otherwise."""
    return np.dtype("<u2" if max(len(sizes_a), len(sizes_b)) <= 1 << 16 else "<u4")


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all overlapping tokens of two tokenizations, given their ends in the same bytes.

    Between two neighbouring cuts of either one lies one token of each, so every cut ends one link.
    """
    cuts = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    cuts = cuts[np.diff(cuts, prepend=0) > 0]
    return np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)


def group_labels(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token, the last token of its group, numbered among those of the second tokenizer."""
    a, b = len(ends_a), len(ends_b)
    # The last token of the other side that begins before this one ends, unless this one reaches farther.
    over_a = np.searchsorted(ends_b, ends_a) + a
    over_b = np.searchsorted(ends_a, ends_b)
    ended = ends_a[over_b] == ends_b if a else np.zeros(0, bool)
    target = np.concatenate([over_a, np.where(ended, np.arange(a, a + b), over_b)])
    while True:
        further = target[target]
        if np.array_equal(further, target):
            return target[:a] - a, target[a:] - a
        target = further


def _packed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b.astype(np.int64)


def tokenize_both(docs: DataFrame, byte_level: str, piece_model: bytes, folder: str) -> DataFrame:
    """Write the ids of both tokenizers to ``folder``: a row for every document, and one with the pairs of each block."""
    kind = docs.select("doc_id").schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, block = _token_pair(byte_level, piece_model), TaskContext.get().partitionId() << 32
        kept = id_type(both.sizes_a, both.sizes_b)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for start, end in block_bounds(texts, 4 << 20):
                tokens = both.encode(texts[start:end])
                # Every text ends a token of both, so a block is aligned like one long text.
                a, b = (np.concatenate(part) for part in zip(*tokens))
                at_a, at_b = overlaps(np.cumsum(both.sizes_a[a]), np.cumsum(both.sizes_b[b]))
                distinct, counts = np.unique(_packed(a[at_a], b[at_b]), return_counts=True)
                n = end - start
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([batch.column(0)[start:end], pa.nulls(1, batch.column(0).type)]),
                    pa.array([block] * (n + 1), pa.int64()),
                    pa.array([*(a.astype(kept).tobytes() for a, _ in tokens), None], pa.binary()),
                    pa.array([*(b.astype(kept).tobytes() for _, b in tokens), None], pa.binary()),
                    pa.array([None] * n + [distinct.astype("<i8").tobytes()], pa.binary()),
                    pa.array([None] * n + [counts.astype("<i8").tobytes()], pa.binary()),
                ], ["doc_id", "block", "a", "b", "pairs", "counts"])
                block += 1

    docs.select("doc_id", "text").mapInArrow(encode, _ROWS.format(kind)).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def count_pairs(tokens: DataFrame) -> DataFrame:
    """Blocks with their distinct pairs: block, a_id, b_id and links in the block."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                pairs = np.frombuffer(pairs, "<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs), block)), pa.array((pairs >> 32).astype(np.int32)),
                     pa.array(pairs.astype(np.int32)), pa.array(np.frombuffer(counts, "<i8"))], ["block", "a_id", "b_id", "links"])

    return tokens.where("pairs IS NOT NULL").select("block", "pairs", "counts").mapInArrow(
        unpack, "block long, a_id int, b_id int, links long")


def pair_statistics(pairs: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus, and whether no other partner of the second id has more."""
    total = pairs.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))
    most = total.groupBy("b_id").agg(F.max("links").alias("most"))
    return total.join(most, "b_id").select("a_id", "b_id", "links", (F.col("links") == F.col("most")).alias("best"))


def group_texts(a: np.ndarray, b: np.ndarray, label_a: np.ndarray, label_b: np.ndarray, ends: np.ndarray) -> list[str]:
    """Groups as ``a1,a2|b1;a3|b2,b3`` (ids of both tokenizers in order), for texts whose last tokens are ``ends``.

    ``ends`` counts the tokens of both sides up to the end of each text.
    """
    side, label = np.repeat([0, 1], [len(a), len(b)]), np.concatenate([label_a, label_b])
    order = np.argsort(label * 2 + side, kind="stable")
    ids, side, label = np.concatenate([a, b])[order].tolist(), side[order], label[order]
    # What follows a token: more of its side, the other side, or the next group.
    after = np.where(label[1:] != label[:-1], 2, side[1:] != side[:-1]).tolist()
    parts = [f"{i}{',|;'[mark]}" for i, mark in zip(ids, [*after, 2])]
    return ["".join(parts[start:end])[:-1] for start, end in zip([0, *ends.tolist()], ends.tolist())]


def align_texts(
    texts_a: list[bytes], texts_b: list[bytes], sizes: tuple[np.ndarray, np.ndarray], known: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> dict[str, np.ndarray | list[str]]:
    """Columns of :func:`align_documents` for texts given by their ids (see :func:`id_type`).

    ``sizes`` are the bytes of each tokenizer's tokens; ``known`` are packed pairs in
    ascending order, their links in the corpus and whether they are the best of their second id.
    """
    keys, links, best = known
    kept = id_type(*sizes)
    a, b = (np.frombuffer(b"".join(texts), kept) for texts in (texts_a, texts_b))
    n_a, n_b = (np.array([len(t) // kept.itemsize for t in texts]) for texts in (texts_a, texts_b))
    ends_a, ends_b = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
    at_a, at_b = overlaps(ends_a, ends_b)
    at = np.searchsorted(keys, _packed(a[at_a], b[at_b]))
    label_a, label_b = group_labels(ends_a, ends_b)

    def summed(values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Sums over each text of values that belong to tokens of the second tokenizer at ``places``."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(total[np.searchsorted(places, np.concatenate([[0], np.cumsum(n_b)]))])

    tokens = np.arange(len(b))
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": summed(label_b == tokens, tokens), "n_links": summed(np.ones(len(at)), at_b),
        "n_best": summed(best[at], at_b), "count_sum": summed(links[at], at_b),
        "groups": group_texts(a, b, label_a, label_b, np.cumsum(n_a + n_b)),
    }


def align_documents(docs: DataFrame, byte_level: str, piece_model: bytes) -> DataFrame:
    """Token groups and links of every document under two tokenizers.

    ``byte_level`` is the content of a byte-level tokenizer file, ``piece_model``
    that of a SentencePiece model, which puts a space before a text; the first is
    given that space. Returns doc_id, n_a and n_b (tokens), n_groups, n_links
    (overlapping pairs), n_best (links to the id that a token of the second is most
    often linked with in the corpus), count_sum (links of the same pairs in the
    corpus, over all links) and groups (see :func:`group_texts`). Texts that are
    null or empty, or that either tokenizer doesn't give back byte by byte, have no
    tokens: zeros and an empty text. Rows that repeat or lack a doc_id are
    aligned and counted like others.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "alignment")
    tokens = tokenize_both(docs, byte_level, piece_model, f"{folder}/tokens")
    pairs = count_pairs(tokens)
    known = pairs.drop("links").join(pair_statistics(pairs), ["a_id", "b_id"])
    kind = tokens.select("doc_id").schema[0].dataType.simpleString()

    # A block's tokenizers would outweigh its tokens, so only the lengths of tokens travel to it.
    sizes = token_sizes(byte_level, piece_model)

    def describe(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        keys = _packed(pairs.column("a_id").to_numpy(), pairs.column("b_id").to_numpy())
        order = np.argsort(keys)
        known = keys[order], pairs.column("links").to_numpy()[order], pairs.column("best").to_numpy()[order]
        a, b = documents.column("a").to_pylist(), documents.column("b").to_pylist()
        parts = [align_texts(a[i:j], b[i:j], sizes, known) for i, j in block_bounds(a, _ALIGNED_BYTES)]
        return pa.table({"doc_id": documents.column("doc_id"), **{
            c: pa.chunked_array([pa.array(part[c]) for part in parts]) for c in parts[0]}})

    return tokens.where("pairs IS NULL").select("doc_id", "block", "a", "b").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        describe, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
