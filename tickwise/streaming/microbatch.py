"""Durable per-batch state for ``foreachBatch`` jobs, and stream runners.

A job keeps everything it carries between micro-batches in folders under its
work root, one partition per batch id: state, outputs, quarantine and how
far it has got (offsets, stream time, totals). A batch replaces its
own partitions when it runs again, and reads only what earlier batches
committed, so a retried or restarted batch gives the same result and no row
is written twice. Structured Streaming's checkpoint decides which batch runs
next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from tickwise.sources.sinks import read_batch, read_batches, write_batch
from tickwise.sources.topics import read_topic_stream


class BatchStore:
    """Folders of one streaming job: ``<root>/<name>/batch_id=<n>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        write_batch(df, self.path(name), batch_id)

    def read(self, spark: SparkSession, name: str, schema: str, before: int | None = None) -> DataFrame:
        return read_batches(spark, self.path(name), schema, before)

    def read_one(self, spark: SparkSession, name: str, schema: str, batch_id: int) -> DataFrame:
        return read_batch(spark, self.path(name), schema, batch_id)

    def read_previous(self, spark: SparkSession, name: str, schema: str, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` wrote; empty for the first batch.

        Fails when a later batch finds nothing, as the job's folders are lost then.
        """
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return self.read_one(spark, name, schema, batch_id - 1)


def start_stream(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, **trigger
) -> StreamingQuery:
    """Start a query that gives ``handler`` each micro-batch; an aggregate gives the groups it changed."""
    writer = stream.writeStream.foreachBatch(handler).outputMode("update").option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def finish(queries: list[StreamingQuery], timeout_s: int | None = None) -> None:
    """Wait until all ``queries`` have ended; when one fails or takes too long, stop the others."""
    try:
        for query in queries:
            if query.awaitTermination(timeout_s) is False:
                raise TimeoutError(f"stream did not finish within {timeout_s} s")
    finally:
        for query in queries:
            query.stop()


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    timeout_s: int | None = None,
) -> None:
    """Process everything the source holds now, then stop.

    Restarting with the same checkpoint continues after the last committed
    micro-batch. A run may take as long as it needs unless ``timeout_s`` is given.
    """
    finish([start_stream(stream, handler, checkpoint, availableNow=True)], timeout_s)


def offset_bounds(df: DataFrame, parts: int, order: str = "log_offset") -> list[int]:
    """Offsets that cut ``df`` into ``parts`` roughly equal arrival ranges.

    Uses an approximate percentile (a bounded sketch), not an exact median.
    """
    if parts <= 1:
        return []
    qs = [i / parts for i in range(1, parts)]
    row = df.agg(F.percentile_approx(order, qs, 100_000).alias("q")).first()
    if row is None or row["q"] is None:
        return []
    return sorted(set(int(v) for v in row["q"]))


def replay_segments(
    table: DataFrame,
    folder: str,
    run: Callable[[DataFrame], None],
    parts: int,
    order: str = "log_offset",
) -> None:
    """Replay a topic dump as a stream, one arrival segment at a time.

    Each segment (a contiguous offset range) is appended to ``folder``, and
    ``run`` then gets a stream of the folder, to continue from its checkpoint
    as a job does when new log segments arrive.
    """
    bounds = offset_bounds(table, parts, order)
    for lo, hi in zip([None, *bounds], [*bounds, None]):
        part = table
        if lo is not None:
            part = part.where(F.col(order) >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col(order) < F.lit(hi))
        part.write.mode("append").parquet(folder)
        run(read_topic_stream(table.sparkSession, folder, table.schema, None))
