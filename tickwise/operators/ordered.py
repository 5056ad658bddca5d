"""Prefix computations in arrival order without a single-partition window.

Stream time (the largest record time seen so far) and running totals are
prefix aggregates over the whole topic in ``seq`` order. A window ordered over
the whole table would run in one task, so both are computed in two levels:

1. ``seq`` is cut into at most ``max_blocks`` contiguous ranges ("blocks"),
   sized from the offset span. One block holds at most ``width`` distinct
   offsets, which bounds the work of one task.
2. Each block is summarised (max or sum). The prefix over the summaries is a
   window over at most ``max_blocks`` rows; the result is broadcast back,
   which is safe because its row count is capped by ``max_blocks``.
3. Inside each block a window partitioned by block finishes the prefix and
   adds the carry of the blocks before it.

Blocks are dealt to as many tasks as their rows need, so the memory of a task
doesn't depend on the size of the topic or on the session's shuffle partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on the number of blocks, and so on the rows of the broadcast
# carry table (two longs each).
MAX_BLOCKS = 1 << 18
# Narrower blocks would cost more in carries than they save in a task.
MIN_WIDTH = 1 << 14
# Rows that one task sorts by arrival.
ROWS_PER_TASK = 1 << 19
# Column with the block of a row.
BLOCK = "_blk"


@dataclass(frozen=True)
class Blocks:
    """Cut of an ordered ``seq`` span, with so many ``rows``, into contiguous equal-width ranges."""

    low: int
    width: int
    rows: int = 0

    @property
    def tasks(self) -> int:
        """Number of tasks among which to deal the blocks; two even for few rows."""
        return max(2, -(-self.rows // ROWS_PER_TASK))

    def index(self, seq: Column) -> Column:
        return F.floor((seq - F.lit(self.low)) / F.lit(self.width)).cast("long")


def plan_blocks(df: DataFrame, seq: str = "seq", max_blocks: int = MAX_BLOCKS) -> Blocks | None:
    """Size blocks from the ``seq`` span of ``df``; None when ``df`` is empty.

    Runs one small aggregate over the ``seq`` column.
    """
    row = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi"), F.count(F.lit(1)).alias("rows")).first()
    if row["lo"] is None:
        return None
    return blocks_for_span(int(row["lo"]), int(row["hi"]), max_blocks, row["rows"])


def blocks_for_span(lo: int, hi: int, max_blocks: int = MAX_BLOCKS, rows: int = 0) -> Blocks:
    """Blocks over the ``seq`` span ``[lo, hi]`` of so many ``rows``, at most ``max_blocks`` of them.

    A block is :data:`MIN_WIDTH` wide, or wider where that many don't suffice.
    """
    return Blocks(lo, max(MIN_WIDTH, -(-(hi - lo + 1) // max_blocks)), rows)


def _carry(tagged: DataFrame, value: str, how: str, by: list[str] | None = None) -> DataFrame:
    agg, by = F.max if how == "max" else F.sum, by or []
    before = Window.partitionBy(*by).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.groupBy(*by, BLOCK)
        .agg(agg(value).alias("_part"))
        .select(*by, BLOCK, agg("_part").over(before).alias("_carry"))
    )


def with_stream_time(
    records: DataFrame,
    out: str = "stream_time_ms",
    seq: str = "seq",
    ts: str = "ts_ms",
    blocks: Blocks | None = None,
    by: list[str] | None = None,
    keep_block: bool = False,
) -> DataFrame:
    """Add ``out`` = largest ``ts`` over rows with ``seq`` up to this row's.

    With ``by`` (the partition of a topic), each group has a stream time and offsets of
    its own; the ``blocks`` of all groups together must stay below :data:`MAX_BLOCKS`.

    Rows with equal ``seq`` must be copies of one record, equal in every
    column; one copy is kept. Copies from one part of the input are dropped
    first, in tasks chosen by record and part, so even a record replayed into a
    large share of the input never reaches one task whole.
    The input should hold only the records that advance stream time.
    With ``keep_block``, the result keeps the column :data:`BLOCK`; its rows are
    partitioned by ``by`` and that column.
    """
    blocks, by = blocks or plan_blocks(records, seq), by or []
    if blocks is None:
        return records.withColumn(out, F.lit(None).cast("long"))
    # Copies are equal in every column, so distinct rows are one per offset.
    once = records.withColumn("_part", F.spark_partition_id()).repartition(blocks.tasks, *by, seq, "_part").distinct().drop("_part")
    tagged = once.withColumn(BLOCK, blocks.index(F.col(seq))).repartition(blocks.tasks, *by, BLOCK).distinct()
    carry = _carry(records.withColumn(BLOCK, blocks.index(F.col(seq))), ts, "max", by)
    upto = Window.partitionBy(*by, BLOCK).orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        tagged.join(F.broadcast(carry), [*by, BLOCK], "left")
        .withColumn(out, F.greatest(F.max(ts).over(upto), F.col("_carry")))
        .drop("_carry", *([] if keep_block else [BLOCK]))
    )


def with_running_sum(
    df: DataFrame,
    value: str,
    order: list[str],
    out: str = "running_total",
    blocks: Blocks | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over this row and all rows before it.

    Rows are ordered by ``order``; its first column is the arrival order used
    to cut blocks, and the columns together must order rows totally.
    """
    seq = order[0]
    blocks = blocks or plan_blocks(df, seq)
    if blocks is None:
        return df.withColumn(out, F.lit(None).cast("long"))
    tagged = df.withColumn(BLOCK, blocks.index(F.col(seq)))
    carry = _carry(tagged, value, "sum")
    upto = (
        Window.partitionBy(BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        tagged.repartition(blocks.tasks, BLOCK).join(F.broadcast(carry), BLOCK, "left")
        .withColumn(out, (F.sum(value).over(upto) + F.coalesce("_carry", F.lit(0))).cast("long"))
        .drop(BLOCK, "_carry")
    )


def with_position(df: DataFrame, order: list[str], folder: str, out: str = "seq") -> DataFrame:
    """Add ``out`` = position of the row, from 1, when rows are sorted by ``order``.

    ``order`` must order the rows totally. They are sorted into ranges and
    written to the new folder ``folder``, which fixes the ranges; the sizes of
    the ranges, one row each, then shift the positions within them.
    """
    # The id numbers the rows of a range from 0 in its low 33 bits, with the range above them.
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_id", F.monotonically_increasing_id()).write.parquet(folder))
    placed = df.sparkSession.read.parquet(folder).withColumn("_range", F.shiftright("_id", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    within = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(shifts), "_range").select(
        (F.col("_shift") + within + 1).alias(out), *df.columns)
