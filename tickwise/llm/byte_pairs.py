"""Byte-level BPE encoding by dynamic programming over prefixes.

Every prefix of a byte string has exactly one encoding, so exactly one last
token. Given the last tokens of all shorter prefixes, the last token of the
next prefix is the only one that may follow the last token before it. The table
of last tokens can be extended byte by byte, and after an edit only the part
near the edit has to be worked out again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from tickwise.llm.blocks import map_texts
from tickwise.llm.pieces import PieceEncoder, gather

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_KEPT_PAIRS = 300_000


class BytePairs:
    """A vocabulary of byte strings by merge rank, which is also their id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.known: dict[int, bool] = {}  # whether an id may follow another, by both in one number
        self._halves: dict[int, tuple[int, int] | None] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two ids whose merge makes ``token``; None for a single byte or if merges never make it."""
        if token not in self._halves:
            data = self.tokens[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= token:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = tuple(self.ranks[p] for p in parts) if len(parts) == 2 else None
        return self._halves[token]

    def follows(self, before: int, token: int) -> bool:
        """Whether ``token`` may come right after ``before`` (-1: the start) in an encoding."""
        pair = before << 32 | token
        known = self.known.get(pair)
        if known is None:
            if len(self.known) >= _KEPT_PAIRS:
                self.known.clear()
            whole = all(len(self.tokens[t]) == 1 or self.halves(t) for t in (before, token) if t >= 0)
            known = self.known[pair] = whole and (before < 0 or self._apart(before, token))
        return known

    def _apart(self, left: int, right: int) -> bool:
        """Whether no merge ever joins bytes of ``left`` and ``right``.

        Goes back in time from the finished tokens. ``ended`` is the rank from
        which on the two neighbours at the seam are no longer there to merge;
        of equal ranks, the merge further left comes first.
        """
        ended = 1 << 40
        while self.ranks.get(self.tokens[left] + self.tokens[right], ended) >= ended:
            a, b = self.halves(left), self.halves(right)
            if a and (not b or left > right):
                ended, left = left, a[1]
            elif b:
                ended, right = right + 1, b[0]
            else:
                return True
        return False

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece of text. In sorted order, a piece goes on from the prefix it shares with the last."""
        out: list[list[int]] = [[]] * len(pieces)
        table = PrefixTable(self)
        for i in sorted(range(len(pieces)), key=pieces.__getitem__):
            piece = pieces[i]
            if (whole := self.ranks.get(piece)) is not None:
                out[i] = [whole]
                continue
            shared = 0
            for a, b in zip(piece, table.data):
                if a != b:
                    break
                shared += 1
            table.shorten(shared)
            table.append(piece[shared:])
            out[i] = table.ids()
        return out


class PrefixTable:
    """The last token of every prefix of a piece, open to appends and edits."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, self.data, self.last = pairs, b"", []
        self.append(data)

    def append(self, data: bytes) -> None:
        done, last = len(self.data), self.last
        self.data = data = self.data + data
        ranks, known, longest = self.pairs.ranks.get, self.pairs.known.get, self.pairs.longest
        for end in range(done + 1, len(data) + 1):
            for start in range(max(0, end - longest), end):
                token = ranks(data[start:end])
                if token is not None:
                    before = last[start - 1] if start else -1
                    fits = known(before << 32 | token)
                    if self.pairs.follows(before, token) if fits is None else fits:
                        last.append(token)
                        break
            else:
                raise ValueError("the vocabulary lacks a byte of the text")

    def shorten(self, size: int) -> None:
        """Keep the first ``size`` bytes."""
        self.data = self.data[:size]
        del self.last[size:]

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in the place of [start, stop); returns how many prefixes were worked out again.

        Work ends where as many last tokens in a row as the longest token has
        bytes are what they were before, as all later ones depend on those alone.
        """
        rest, tail, shift = self.last[stop:], self.data[stop:], start + len(data)
        self.shorten(start)
        self.append(data)
        same = 0
        for i, byte in enumerate(tail):
            self.append(bytes([byte]))
            same = same + 1 if self.last[-1] == rest[i] else 0
            if same >= self.pairs.longest:
                self.data += tail[i + 1 :]
                self.last += rest[i + 1 :]
                return shift + i + 1 - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.pairs.tokens[out[-1]])
        return out[::-1]


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the multilingual one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


class ByteLevelEncoder:
    """Encodes and decodes whole texts with the ranks of a rank file's content."""

    def __init__(self, ranks: bytes):
        self.pairs = BytePairs({base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
        self.pieces = PieceEncoder(self._encode_pieces)
        tokens = [self.pairs.tokens.get(i, b"") for i in range(max(self.pairs.tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _encode_pieces(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.pairs.encode([p.encode() for p in new])
        return np.array([i for part in ids for i in part], np.uint32), np.array([len(part) for part in ids], np.int64)

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """Ids of each text; a null text has none."""
        ids, counts = self.pieces.ids([(t or b"").decode() for t in texts])
        return np.split(ids, np.cumsum(counts)[:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.bytes, self.starts[ids], self.sizes[ids]).tobytes()


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> ByteLevelEncoder:
    return ByteLevelEncoder(ranks)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, n_tokens and ids of every row of ``docs``; a null or empty text has no ids."""
    def encode(columns: list[list], texts: list[bytes | None]) -> dict:
        ids = _encoder(ranks).encode(texts)
        return {"doc_id": columns[0], "n_tokens": [len(i) for i in ids], "ids": ids}

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return map_texts(docs, ["doc_id", "text"], f"doc_id {kind}, n_tokens long, ids array<int>", encode)


def encoding_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Digests of the ids of every row of ``docs``, and of the bytes they decode to.

    ids_sha256 covers the ids as little-endian unsigned 32-bit integers.
    """
    def digest(columns: list[list], texts: list[bytes | None]) -> dict:
        encoder = _encoder(ranks)
        ids = encoder.encode(texts)
        return {
            "doc_id": columns[0], "n_tokens": [len(i) for i in ids],
            "ids_sha256": [hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids],
            "decoded_sha256": [hashlib.sha256(encoder.decode(i)).hexdigest() for i in ids],
        }

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return map_texts(docs, ["doc_id", "text"], f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string", digest)
