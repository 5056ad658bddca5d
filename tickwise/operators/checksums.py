"""Reduces the values of each key, in arrival order, to one checksum.

The checksum starts with a key's first value; every further value ``v`` turns it
from ``c`` into ``31 * c + v``, in 64-bit arithmetic that wraps around. Neither
order nor grouping of such a reduction is free, but the results of two
neighbouring stretches combine: the earlier one counts ``31 ** n`` times, where
``n`` is the length of the later one. So a key's values are reduced within blocks
of arrival first, and then the blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.ordered import Blocks, plan_blocks

FACTOR = 31


def _reducer(by: list[str], order: str) -> Callable:
    """Reduces rows sorted by ``by`` and ``order`` to one row for each ``by``; all but one of equal rows are left out.

    Nested functions, so that the workers need only the libraries.
    """
    factor = FACTOR

    def power(n: np.ndarray) -> np.ndarray:
        out, base = np.ones(len(n), np.uint64), factor
        for bit in range(int(n.max()).bit_length()):
            out[n >> bit & 1 == 1] *= np.uint64(base)
            base = base * base % (1 << 64)
        return out

    def reduce(rows: pa.Table) -> pa.Table:
        same = np.ones(rows.num_rows, bool)
        same[0] = False
        for name in by:
            column = rows.column(name).combine_chunks()
            same[1:] &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        place = rows.column(order).to_numpy()
        kept = np.flatnonzero(~(same & (place == np.roll(place, 1))))
        rows, same = rows.take(kept), same[kept]
        starts = np.flatnonzero(~same)
        lasts = np.append(starts[1:], len(same)) - 1
        upto = np.cumsum(rows.column("records").to_numpy())
        later = np.repeat(upto[lasts], lasts - starts + 1) - upto
        terms = rows.column("checksum").to_numpy().view(np.uint64) * power(later)
        out = rows.take(lasts)
        for name, values in (("records", np.diff(upto[lasts], prepend=0)), ("checksum", np.add.reduceat(terms, starts).view(np.int64))):
            out = out.set_column(out.schema.get_field_index(name), name, pa.array(values))
        return out

    def run(batches):
        held = None  # a batch's last row may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([batch])
                rows = reduce(rows if held is None else pa.concat_tables([held, rows.cast(held.schema)]))
                held = rows.slice(rows.num_rows - 1)
                yield from rows.slice(0, rows.num_rows - 1).to_batches()
        if held is not None:
            yield from held.to_batches()

    return run


def key_checksums(records: DataFrame) -> DataFrame:
    """``key``, ``records`` and ``checksum`` of every key; copies (equal ``seq``) count once.

    A hot key is spread over its blocks of arrival, each of which leaves one row.
    """
    blocks = plan_blocks(records) or Blocks(0, 1)
    rows = records.select("key", blocks.index(F.col("seq")).alias("block"), "seq",
                          F.lit(1).cast("long").alias("records"), F.col("value").alias("checksum"))
    schema = "key string, block long, seq long, records long, checksum long"
    parts = rows.repartition("key", "block").sortWithinPartitions("key", "block", "seq").mapInArrow(_reducer(["key", "block"], "seq"), schema)
    whole = parts.repartition("key").sortWithinPartitions("key", "block").mapInArrow(_reducer(["key"], "block"), schema)
    return whole.select("key", "records", "checksum")
