"""Shared helpers for operators that read whole texts in Arrow batches.

Texts reach Python as bytes, several at a time, so that numpy works on blocks
of a few megabytes instead of on single short texts. A text is never cut: one
that is longer than a block forms a block of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 2 << 20
LONG = 256

# Bytes that separate words when only white space does: 0x20 and 0x09 to 0x0D.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes that belong to words of lower-case letters, digits and non-ASCII text.
WORD = np.zeros(256, dtype=bool)
WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
# Lower-cases A to Z and leaves every other byte alone.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def map_texts(
    df: DataFrame, columns: list[str], schema: str, work: Callable[[list[list], list], Iterable[pa.RecordBatch] | dict]
) -> DataFrame:
    """Run ``work(columns, texts)`` on blocks of rows of ``df``.

    The last of ``columns`` is the text; it arrives as a list of bytes (None
    for null). ``work`` returns a dict of equally long output columns.
    """
    names = [f.split(" ", 1)[0] for f in _fields(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(columns) - 1).cast(pa.binary()).to_pylist()
            others = [batch.column(i).to_pylist() for i in range(len(columns) - 1)]
            for a, b in block_bounds(texts):
                out = work([c[a:b] for c in others], texts[a:b])
                arrays = [out[n] if isinstance(out[n], pa.Array) else pa.array(out[n], types[n]) for n in names]
                yield pa.RecordBatch.from_arrays(arrays, names)

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    types = {f.name: to_arrow_type(f.dataType) for f in _parse_datatype_string(schema)}
    return df.select(*columns).mapInArrow(run, schema)


def _fields(schema: str) -> list[str]:
    """Top-level fields of a schema string."""
    out, depth, last = [], 0, 0
    for i, c in enumerate(schema):
        depth += (c == "<") - (c == ">")
        if c == "," and not depth:
            out.append(schema[last:i].strip())
            last = i + 1
    return [*out, schema[last:].strip()]


def block_bounds(texts: list[bytes | None], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``size`` bytes, one text at least."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if i > start and held + n > size:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(texts):
        yield start, len(texts)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    while len(_powers[0]) < n:
        m = len(_powers[0])
        for k, base in enumerate((_BASE, _INVERSE)):
            _powers[k] = np.concatenate([_powers[k], _powers[k] * np.uint64(pow(base, m, 1 << 64))])
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of ``symbols`` (bytes or small ints)."""
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(_VALUES[symbols] * powers(len(symbols))[0], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the strings [start, end), equal for equal strings."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def seal_long(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: Callable[[int, int], bytes]) -> np.ndarray:
    """``hashes`` of the strings [start, end), with a stronger hash for the long ones.

    Polynomial hashes modulo 2**64 can agree for chosen strings of a thousand symbols.
    """
    for i in np.flatnonzero(ends - starts >= LONG):
        hashes[i] = int.from_bytes(hashlib.blake2b(text(starts[i], ends[i]), digest_size=8).digest(), "little")
    return hashes


def word_spans(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes for which ``inside`` is true."""
    flags = np.zeros(len(data) + 2, np.int8)
    flags[1:-1] = inside[data]
    edges = np.flatnonzero(np.diff(flags))
    return edges[0::2], edges[1::2]


def hashed_words(texts: list[bytes | None], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all ``texts`` and where each text's words begin.

    The second array has one entry more than there are texts; text ``i`` owns
    the words from entry ``i`` up to entry ``i + 1``.
    """
    data = np.frombuffer(b"\n".join([t or b"" for t in texts]).translate(LOWER), np.uint8)
    starts, ends = word_spans(data, inside)
    lengths = np.fromiter((len(t or b"") for t in texts), np.int64, len(texts))
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    hashes = seal_long(span_hashes(prefix_sums(data), starts, ends), starts, ends, lambda a, b: data[a:b].tobytes())
    return hashes, np.searchsorted(starts, begins)
