"""Stream time at the arrival of every record, kept for each partition of a topic.

Offsets and stream time (the largest record time so far) count within a
partition, so no partition makes another one's records late. Each micro-batch
notes how far every partition has got; the next one goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.ordered import MAX_BLOCKS, blocks_for_span, with_stream_time
from tickwise.operators.records import accepted_records, decode_records, topic_quarantine
from tickwise.streaming.microbatch import BatchStore

PARTITION = "topic_partition"
STREAM_TIME = "stream_time_ms"
MARKS_SCHEMA = f"{PARTITION} long, last_seq long, {STREAM_TIME} long"


def with_partition(records: DataFrame) -> DataFrame:
    """``records`` with a ``topic_partition``, 0 where the topic has only one."""
    return records if PARTITION in records.columns else records.withColumn(PARTITION, F.lit(0).cast("long"))


def stamp_arrivals(store: BatchStore, records: DataFrame, batch_id: int, keep_block: bool = False) -> DataFrame:
    """Records of a micro-batch that are new in their partition, once each, with stream time at their arrival.

    ``records`` (``topic_partition``, ``seq``, ``ts_ms`` and others) are read several
    times, so they should come from persisted rows. Marks go to the ``marks`` of ``store``, one row
    for each partition. ``keep_block`` is that of :func:`with_stream_time`.
    """
    spark = records.sparkSession
    marks = store.read_previous(spark, "marks", MARKS_SCHEMA, batch_id)
    # One row for each partition of the topic.
    seen = records.groupBy(PARTITION).agg(
        F.max("seq").alias("last_seq"), F.max("ts_ms").alias(STREAM_TIME), F.min("seq").alias("lo"), F.count(F.lit(1)).alias("rows")).collect()
    latest = spark.createDataFrame([row[:3] for row in seen], MARKS_SCHEMA)
    store.write(marks.unionByName(latest).groupBy(PARTITION).agg(
        F.max("last_seq").alias("last_seq"), F.max(STREAM_TIME).alias(STREAM_TIME)), "marks", batch_id)
    if not seen:
        return records.withColumn(STREAM_TIME, F.lit(None).cast("long"))
    # One row for each partition, so the marks can be broadcast.
    before = marks.select(PARTITION, F.col("last_seq").alias("_done"), F.col(STREAM_TIME).alias("_before"))
    fresh = records.join(F.broadcast(before), PARTITION, "left").where(F.col("_done").isNull() | (F.col("seq") > F.col("_done")))
    blocks = blocks_for_span(
        min(row["lo"] for row in seen), max(row["last_seq"] for row in seen), max(1, MAX_BLOCKS // len(seen)), sum(row["rows"] for row in seen))
    return with_stream_time(fresh, blocks=blocks, by=[PARTITION], keep_block=keep_block).withColumn(
        STREAM_TIME, F.greatest(STREAM_TIME, "_before")).drop("_done", "_before")


class ArrivalLog:
    """``foreachBatch`` handler that appends the usable keyed records of a topic, stamped with their arrival.

    A record's arrival is its partition's stream time. Jobs that read the log as a
    stream must bear copies, as a batch that is run again is written again.
    """

    SCHEMA = f"{PARTITION} long, seq long, key string, ts_ms long, value long, {STREAM_TIME} long, batch_id long"

    def __init__(self, root: str):
        self.store = BatchStore(root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch).drop("key_utf8")
        # Several actions read the batch; keep its decoded rows for them. The partition is kept with
        # them, as Spark can't partition by a column that it knows to be constant.
        records = with_partition(decoded).persist()
        try:
            self.store.write(topic_quarantine(records.select(decoded.columns), keyed=True), "quarantine", batch_id)
            usable = accepted_records(records, keyed=True).select(PARTITION, "seq", "key", "ts_ms", "value")
            self.store.write(stamp_arrivals(self.store, usable, batch_id), "records", batch_id)
        finally:
            records.unpersist()
