"""Streaming window jobs that publish window updates per micro-batch.

Window state is a table of the records themselves, with those of one key and
millisecond combined (see :func:`tickwise.operators.windows.combined_records`).
That is much smaller than a table of overlapping windows. Each micro-batch
appends its own records and works out the windows they touch, together with
earlier records close enough to share one; other windows are neither read nor
written again. Late records never change a
window, even when they share a micro-batch with newer records, because each
record is judged by stream time at its own arrival.

A topic may have several partitions, each with offsets and a stream time of its
own. A window takes the records of all of them, so that a slow partition loses
none to another one's progress. A sliding window exists once any partition has
defined it in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.codecs import floor_to
from tickwise.operators import windows as W
from tickwise.operators.records import accepted_records, decode_records, rekey, topic_quarantine
from tickwise.streaming.arrivals import MARKS_SCHEMA, PARTITION, stamp_arrivals, with_partition
from tickwise.streaming.microbatch import BatchStore

PARTS_SCHEMA = "key string, ts_ms long, ahead long, seq long, value long, n long"
TOTALS_SCHEMA = "batch_total long, running_total long"
# At most so many stretches of time tell which records or updates can concern the same windows.
_STRETCHES = 4096
UPDATE_SCHEMA = "key string, window_start_ms bigint, window_end_ms bigint, value bigint"


class WindowJob:
    """``foreachBatch`` handler for one windowed aggregation.

    ``kind`` is ``tumbling``, ``hopping`` or ``sliding``; ``measure`` is
    ``first`` or ``count``. Records are re-keyed to ``'1'`` unless
    ``per_key``. With ``running_total`` the job also keeps the sum of all
    published values in a ``totals`` side output.
    """

    def __init__(
        self,
        root: str,
        kind: str,
        measure: str,
        size: int = 9,
        advance: int = 1,
        grace: int = 1,
        per_key: bool = False,
        running_total: bool = False,
    ):
        if kind not in ("tumbling", "hopping", "sliding") or measure not in ("first", "count"):
            raise ValueError(f"unknown window job {kind}/{measure}")
        self.store = BatchStore(root)
        self.kind, self.measure = kind, measure
        self.size, self.advance, self.grace = size, advance, grace
        self.per_key = per_key
        self.running_total = running_total

    def _merged(self, parts: DataFrame, rows: int, *more: F.Column) -> DataFrame:
        """The windows that exist, from the combined records ``parts``, of which there are ``rows``."""
        tasks = W.window_tasks(rows)
        if self.kind == "sliding":
            pairs = W.sliding_pairs(parts, self.size, tasks)
        else:
            pairs = W.hopping_pairs(parts, self.size, self.size if self.kind == "tumbling" else self.advance, tasks)
        return W.window_aggregates(pairs, self.size, self.grace, *more).where(W.window_live(self.size, self.grace))

    def windows(self, spark: SparkSession) -> DataFrame:
        """Every window so far: key, start, end, records and first_value.

        Of records that have the same offset in different partitions, either may count as the first.
        """
        parts = self.store.read(spark, "parts", PARTS_SCHEMA)
        return self._merged(parts, parts.count()).select(
            "key", W.START, (F.col(W.START) + F.lit(self.size)).alias(W.END), F.col("cnt").alias("records"), "first_value")

    def open_windows(self, spark: SparkSession, batch_id: int, retention: int = 300_000) -> DataFrame:
        """Windows that start within ``retention`` of the latest stream time after micro-batch ``batch_id``."""
        latest = self.store.read_one(spark, "marks", MARKS_SCHEMA, batch_id).agg(F.max(W.ST)).scalar()
        return W.retained(self.windows(spark), latest, retention)

    # -- one micro-batch ----------------------------------------------------------

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch).drop("key_utf8")
        if not self.per_key:
            decoded = rekey(decoded)
        # Several actions read the batch; keep its decoded rows for them. The partition is kept with
        # them, as Spark can't partition by a column that it knows to be constant.
        records = with_partition(decoded).persist()
        try:
            self.store.write(topic_quarantine(records.select(decoded.columns), self.per_key), "quarantine", batch_id)
            usable = accepted_records(records, keyed=self.per_key).select(PARTITION, "seq", "key", "ts_ms", "value")
            stamped = stamp_arrivals(self.store, usable, batch_id, keep_block=True)
            self.store.write(W.combined_records(stamped, self.size + self.grace), "parts", batch_id)
        finally:
            records.unpersist()
        self._publish(batch.sparkSession, batch_id)

    def _publish(self, spark: SparkSession, batch_id: int) -> None:
        """Publish the windows that gained a member or came to life in this micro-batch."""
        new = self.store.read_one(spark, "parts", PARTS_SCHEMA, batch_id)
        t, reach = F.col("ts_ms"), self.size + 1  # records further apart share no window
        span = new.agg(F.min(t).alias("lo"), F.max(t).alias("hi"), F.count(F.lit(1)).alias("rows")).first()
        lo, hi = span["lo"] or 0, span["hi"] or 0
        width = max(reach, 1 + (hi - lo) // _STRETCHES)
        near = new.select(F.explode(F.array(*(floor_to(t + F.lit(d), width) for d in (-reach, 0, reach)))).alias("stretch")).distinct()
        old = self.store.read(spark, "parts", PARTS_SCHEMA, before=batch_id).drop("batch_id").where(t.between(lo - reach, hi + reach))
        old = old.withColumn("stretch", floor_to(t, width)).join(F.broadcast(near), "stretch", "left_semi").drop("stretch")
        is_new, time, counted = F.col("new"), F.col("time"), F.col("counted")
        merged = self._merged(
            old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True))), old.count() + span["rows"],
            F.max(is_new & counted).alias("joined"), F.max("new").alias("new"),
            F.min(F.when(~is_new & F.col("defines"), time)).alias("old_def_st"), F.min(F.when(~is_new & F.col("member"), time)).alias("old_mem_st"),
            F.sum(F.when(~is_new & counted, F.col("n"))).alias("old_cnt"))
        existed = W.window_live(self.size, self.grace, "old_")
        value = F.col("first_value") if self.measure == "first" else F.col("cnt")
        updates = merged.where(F.col("new") & (F.col("joined") | ~F.coalesce(existed, F.lit(False)))).select(
            "key", W.START, (F.col(W.START) + F.lit(self.size)).alias(W.END), value.alias("value"))
        # Neighbouring windows often have the same value, so they take less space in order.
        self.store.write(updates.sortWithinPartitions(W.START), "updates", batch_id)
        if self.running_total:
            before = self.store.read_previous(spark, "totals", TOTALS_SCHEMA, batch_id).first()
            total = self.store.read_one(spark, "updates", UPDATE_SCHEMA, batch_id).agg(F.sum("value")).first()[0] or 0
            row = (total, total + (before["running_total"] if before else 0))
            self.store.write(spark.createDataFrame([row], TOTALS_SCHEMA), "totals", batch_id)


def final_windows(spark: SparkSession, root: str) -> DataFrame:
    """Last published update of every window.

    Where only one micro-batch published updates for a stretch of time, these are
    the last ones; only the others are compared.
    """
    store = BatchStore(root)
    updates = store.read(spark, "updates", UPDATE_SCHEMA)
    # Every micro-batch leaves marks, a row for each partition, before it publishes. After a single one nothing is compared.
    if store.read(spark, "marks", MARKS_SCHEMA).select("batch_id").distinct().count() < 2:
        return updates.select("key", W.START, W.END, "value")
    span = updates.agg(F.min(W.START).alias("lo"), F.max(W.START).alias("hi")).first()
    stretch = floor_to(W.START, 1 + ((span["hi"] or 0) - (span["lo"] or 0)) // _STRETCHES)
    shared = updates.groupBy(stretch.alias("stretch")).agg((F.min("batch_id") < F.max("batch_id")).alias("shared"))
    tagged = updates.withColumn("stretch", stretch).join(F.broadcast(shared), "stretch")
    last = tagged.where("shared").groupBy("key", W.START, W.END).agg(F.max_by("value", "batch_id").alias("value"))
    return tagged.where("not shared").select("key", W.START, W.END, "value").unionByName(last)


def published_updates(spark, root: str) -> DataFrame:
    """Every published update with the micro-batch that published it."""
    return BatchStore(root).read(spark, "updates", UPDATE_SCHEMA)


def running_totals(spark, root: str) -> DataFrame:
    """Per micro-batch: sum of published values and the running total."""
    return BatchStore(root).read(spark, "totals", TOTALS_SCHEMA)

