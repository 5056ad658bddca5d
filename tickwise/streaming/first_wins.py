"""Streaming first-write-wins state, with optional delayed release.

The first record of every key is a streaming aggregate that Spark keeps in its
state store, inside the query's checkpoint. Each micro-batch yields the keys
it touched; a key is new when its first record lies behind everything earlier
batches have read of its partition. So no batch looks up stored keys.

New first records are appended to a table, sorted by due time. A release reads
only the ranges of it that fell due since the last batch: in ``once`` mode a
record is released in the batch whose clock (the largest record time seen)
first reaches its tick. ``repeat`` mode emits every due record again whenever
the clock has reached another tick, at most once per micro-batch. In ``clock``
mode a stream of clock ticks releases records, so that they go out on time even
while the topic is quiet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from tickwise.functions.codecs import be_bytes, be_long, ceil_to, epoch_ms, floor_to, ms_to_timestamp, utf8_text
from tickwise.operators.release import TICK_MS
from tickwise.streaming.microbatch import BatchStore, finish, start_stream

# prepare(rows) -> (usable rows with key, seq, ts_ms and payload columns; quarantine rows).
# The usable rows come from a stream, so they must not need state of their own. Those with a null key are not kept.
# None in place of the quarantine if the stream holds usable rows only.
Prepare = Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]

PARTITION = "topic_partition"
MARKS_SCHEMA = f"{PARTITION} long, last_seq long, last_ts_ms long"
OUTPUT_SCHEMA = f"{PARTITION} long, key binary, value binary, record_ts timestamp"
CLOCK_SCHEMA = "clock_ms long, stored long"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


_PARTITIONS = "spark.sql.shuffle.partitions"
# Records of a micro-batch that one task may bring into its part of the state.
RECORDS_PER_PART = 1 << 21
# Keys that one task sorts by due time.
KEYS_PER_TASK = 1 << 18


@contextmanager
def state_on_disk(spark: SparkSession, records: int = 0) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, so keys need not fit in memory.

    The state gets as many parts as ``records`` in one micro-batch need, if those are
    more than the session's shuffle partitions. A restarted query keeps the number it had.
    """
    before = {name: spark.conf.get(name) for name in (_PROVIDER, _PARTITIONS)}
    spark.conf.set(_PROVIDER, _ROCKSDB)
    spark.conf.set(_PARTITIONS, max(int(before[_PARTITIONS]), -(-records // RECORDS_PER_PART)))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def first_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """First record of every key in each partition of a topic, and the last offset and time seen with the key."""
    return records.groupBy(PARTITION, "key").agg(
        F.min("seq").alias("seq"), *[F.min_by(c, "seq").alias(c) for c in columns],
        F.max("seq").alias("last_seq"), F.max("ts_ms").alias("last_ts_ms"))


class FirstWinsJob:
    """Streaming job that keeps the first record of every key.

    ``columns`` declares the payload columns kept with a key, as in ``"value
    long"``. Records without a ``topic_partition`` form one partition. Within a
    partition, records must arrive in the order of ``seq``; copies of earlier
    records may come at any time. With ``release`` set to ``once``,
    ``repeat`` or ``clock`` (columns ``ts_ms`` and ``value`` required), due records are
    appended to the ``output`` folder as wire records, and given to ``publish``
    as well if that is set. A batch that is run again replaces its output but
    publishes again. In ``clock`` mode, :meth:`start_clock` or :meth:`tick` releases them, once.
    ``records`` is the size of the largest micro-batch, if it is known (see :func:`state_on_disk`).
    """

    def __init__(
        self,
        root: str,
        prepare: Prepare,
        columns: str,
        release: str | None = None,
        tick: int = TICK_MS,
        publish: Callable[[DataFrame], None] | None = None,
        records: int = 0,
    ):
        if release not in (None, "once", "repeat", "clock"):
            raise ValueError(f"unknown release mode {release!r}")
        self.store = BatchStore(root)
        self.prepare = prepare
        self.columns = [c.split()[0] for c in columns.split(",")]
        self.state_schema = f"{PARTITION} long, key string, seq long, {columns}" + (", due_ms long" if release else "")
        self.release = release
        self.tick_ms = tick
        self.publish = publish
        self.records = records

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job on a raw topic stream: one query for the state, one for the quarantine."""
        usable, rejected = self.prepare(stream)
        if PARTITION not in usable.columns:
            usable = usable.withColumn(PARTITION, F.lit(0).cast("long"))
        with state_on_disk(stream.sparkSession, self.records):
            queries = [start_stream(first_records(usable, self.columns), self.keep, self.store.path("checkpoint/keys"), **trigger)]
            if rejected is not None:
                queries.append(start_stream(stream, self.reject, self.store.path("checkpoint/rejects"), **trigger))
            return queries

    def run_available(self, stream: DataFrame) -> None:
        """Process everything the source holds now, then stop."""
        finish(self.start(stream, availableNow=True))

    def state(self, spark: SparkSession) -> DataFrame:
        """The first record of every key so far."""
        return self.store.read(spark, "state", self.state_schema)

    def reject(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write(self.prepare(batch)[1], "quarantine", batch_id)

    def keep(self, touched: DataFrame, batch_id: int) -> None:
        """Store the new keys among ``touched`` (see :func:`first_records`) and release what fell due."""
        spark = touched.sparkSession
        touched = touched.where(F.col("key").isNotNull()).persist()
        try:
            marks = self.store.read_previous(spark, "marks", MARKS_SCHEMA, batch_id)
            seen = marks.unionByName(touched.select(marks.columns)).groupBy(PARTITION).agg(
                F.max("last_seq").alias("last_seq"), F.max("last_ts_ms").alias("last_ts_ms"))
            done = marks.select(PARTITION, F.col("last_seq").alias("done"))
            # One row for each partition of the topic. Broadcast, as a shuffle would bring all keys of one together.
            fresh = touched.drop("last_seq", "last_ts_ms").join(F.broadcast(done), PARTITION, "left").where(
                F.col("done").isNull() | (F.col("seq") > F.col("done"))).drop("done")
            if self.release:
                fresh = fresh.withColumn("due_ms", F.greatest("ts_ms", "value"))
                tasks = -(-touched.count() // KEYS_PER_TASK) or 1
                fresh = fresh.repartitionByRange(tasks, "due_ms", "key").sortWithinPartitions("due_ms")
            self.store.write(fresh, "state", batch_id)
            self.store.write(seen, "marks", batch_id)
        finally:
            touched.unpersist()
        if self.release in ("once", "repeat"):
            self._release(spark, batch_id, self._clock(marks), self._clock(self.store.read_one(spark, "marks", MARKS_SCHEMA, batch_id)))

    def _clock(self, marks: DataFrame) -> int | None:
        """The last tick that the clock has reached."""
        return marks.agg(floor_to(F.max("last_ts_ms"), self.tick_ms)).first()[0]

    def _release(self, spark: SparkSession, batch_id: int, before: int | None, now: int | None) -> None:
        due = F.col("due_ms") <= F.lit(now).cast("long")
        new = self.store.read_one(spark, "state", self.state_schema, batch_id).where(due)
        old = self.store.read(spark, "state", self.state_schema, before=batch_id).where(due).drop("batch_id")
        if self.release == "once":
            old = old.where(F.col("due_ms") > F.lit(before).cast("long"))
            out = old.unionByName(new).withColumn("tick_ms", ceil_to(F.col("due_ms"), self.tick_ms))
        else:
            out = old.unionByName(new).withColumn("tick_ms", F.lit(now).cast("long")).where(F.lit(now != before))
        self._emit(out, batch_id)

    def start_clock(self, spark: SparkSession, **trigger) -> StreamingQuery:
        """Start a stream of wall-clock ticks, which releases records whether or not new ones arrive."""
        def tick(batch: DataFrame, batch_id: int) -> None:
            self.tick(spark, batch.agg(F.unix_millis(F.max("timestamp"))).first()[0], batch_id)

        trigger = trigger or {"processingTime": f"{self.tick_ms} milliseconds"}
        return start_stream(spark.readStream.format("rate").load(), tick, self.store.path("checkpoint/clock"), **trigger)

    def tick(self, spark: SparkSession, now: int | None, batch_id: int) -> None:
        """Release every stored record that is due at ``now`` (epoch ms) and wasn't released by an earlier tick.

        Ticks are numbered from 0 by ``batch_id``; the clock never goes back. A record that was
        stored after its due time had passed is released by the next tick. None releases nothing.
        """
        last = self.store.read_previous(spark, "clock", CLOCK_SCHEMA, batch_id).first()
        before, done = (last["clock_ms"], last["stored"]) if last else (None, -1)
        stored = done
        if now is not None:
            now = max(now // self.tick_ms * self.tick_ms, before or 0)
            # A batch of new keys is complete once its marks are there.
            marks = self.store.read(spark, "marks", MARKS_SCHEMA).where(F.col("batch_id") >= done)
            stored = max(done, marks.agg(F.max("batch_id")).first()[0] or 0) if marks.take(1) else done
        kept, due = F.col("batch_id"), F.col("due_ms")
        waiting = ((kept <= done) & (due > F.lit(before).cast("long"))) | ((kept > done) & (kept <= stored))
        out = self.store.read(spark, "state", self.state_schema).where((due <= F.lit(now).cast("long")) & waiting)
        self._emit(out.withColumn("tick_ms", ceil_to(due, self.tick_ms)), batch_id)
        self.store.write(spark.createDataFrame([(now if now is not None else before, stored)], CLOCK_SCHEMA), "clock", batch_id)

    def _emit(self, out: DataFrame, batch_id: int) -> None:
        """Write released records in wire form, with the time at which they arrived."""
        wire = out.select(
            PARTITION,
            F.col("key").cast("binary").alias("key"),
            be_bytes("value").alias("value"),
            ms_to_timestamp("tick_ms").alias("record_ts"),
            "ts_ms",
        )
        self.store.write(wire, "output", batch_id)
        if self.publish:
            self.publish(self.store.read_one(out.sparkSession, "output", OUTPUT_SCHEMA, batch_id))


def released(spark: SparkSession, root: str) -> DataFrame:
    """Everything a release job published, decoded: topic_partition, key, value, tick_ms and ts_ms (arrival)."""
    return BatchStore(root).read(spark, "output", f"{OUTPUT_SCHEMA}, ts_ms long").select(
        PARTITION, utf8_text("key").alias("key"), be_long("value").alias("value"), epoch_ms("record_ts").alias("tick_ms"), "ts_ms")
