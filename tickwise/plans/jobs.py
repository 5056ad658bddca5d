"""Streaming and publishing jobs over the dataset tables.

Streaming jobs read a topic table as a stream. Where the output shows restarts
or single micro-batches, the table is first appended to a source folder in
arrival segments, and the job catches up after each one. All job folders live in a fresh run folder
under the session's checkpoint directory. Each function returns what the job
left in its output, read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.codecs import be_bytes, epoch_ms, ms_to_timestamp, render_ms
from tickwise.functions.json_event import parse_event_payloads
from tickwise.operators import events as E
from tickwise.operators.ordered import plan_blocks
from tickwise.operators.records import accepted_records, decode_records, latest_per_key, one_per_offset, topic_quarantine
from tickwise.plans import events as event_queries
from tickwise.plans import records as record_queries
from tickwise.plans import windows as window_queries
from tickwise.plans.common import (
    DECODED_TOPIC_CTE,
    GRACE_MS,
    HOP_ADVANCE_MS,
    HOP_GRACE_MS,
    KEPT_CTE,
    SLIDING_DIFF_MS,
    STREAM_TIME_CTE,
    USABLE_KEYED_CTE,
    WINDOW_MS,
    with_ctes,
)
from tickwise.sources.sinks import BATCH, new_run_folder, read_batches, write_batch
from tickwise.sources.topics import (
    SINK_RECORDS_SCHEMA,
    read_event_models,
    read_kafka_topic,
    read_partitioned_records,
    read_sink_records,
    read_table_stream,
    read_topic_records,
    read_topic_stream,
    write_kafka_topic,
)
from tickwise.streaming.arrivals import STREAM_TIME, ArrivalLog
from tickwise.streaming.first_wins import FirstWinsJob, released
from tickwise.streaming.history import DueTimeHistory
from tickwise.streaming.microbatch import replay_segments, run_available
from tickwise.streaming.window_jobs import (
    WindowJob,
    final_windows,
    published_updates,
    running_totals,
)

# Arrival segments of the jobs whose output shows every micro-batch.
SEGMENTS = 3
# The clock of the quiet topic runs on until 2026-04-02 00:00:00 UTC.
CLOCK_UNTIL_MS = 1775088000000


def _topic_for_release(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    decoded = decode_records(raw)
    return accepted_records(decoded, keyed=True).drop("value_bytes", "key_utf8"), topic_quarantine(decoded, keyed=True)


def _payloads_for_event_table(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    # Payloads that give no name are left to the job, which drops null keys. Spark would move a filter
    # on the name below the parse, and parse a payload again for every part of the condition.
    usable = parse_event_payloads(raw).select(
        F.col("name").alias("key"), F.col("log_offset").alias("seq"), epoch_ms("record_ts").alias("ts_ms"), "date_time", "number"
    )
    return usable, E.json_split(raw)[1]


def release_job(
    root: str, mode: str | None = "once", publish: Callable[[DataFrame], None] | None = None, records: int = 0
) -> FirstWinsJob:
    """The release job over an input topic.

    ``mode`` is ``once``, ``repeat`` or None (keep first-write-wins state
    only). ``root`` is a folder every executor can reach; the job keeps its
    checkpoint, outputs and quarantine there. ``records`` is the size of the
    largest micro-batch, if known.
    """
    return FirstWinsJob(root, _topic_for_release, "ts_ms long, value long", release=mode, publish=publish, records=records)


def window_handler(root: str, **settings) -> WindowJob:
    """``foreachBatch`` handler publishing window updates (see :class:`WindowJob`)."""
    return WindowJob(root, **settings)


def delayed_release_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming release: each key's first record, released once when due."""
    root = new_run_folder(spark, "delayed_release")
    release_job(root, records=read_topic_records(spark, folder).count()).run_available(read_table_stream(spark, folder, "topic_records"))
    return released(spark, root).drop("topic_partition", "ts_ms")


def delayed_release_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The release job stopped at the median offset and restarted from its checkpoint."""
    root = new_run_folder(spark, "delayed_release_restart")
    topic = read_topic_records(spark, folder)
    records = topic.count() // 2
    replay_segments(topic, f"{root}/source", lambda stream: release_job(root, records=records).run_available(stream), 2)
    return released(spark, root).drop("topic_partition", "ts_ms")


def delayed_release_repeat_job(spark: SparkSession, folder: str) -> DataFrame:
    """The release job in repeat mode: all due records again on new clock ticks, one tick per micro-batch at most."""
    root = new_run_folder(spark, "delayed_release_repeat")
    job = release_job(root, "repeat")
    replay_segments(read_topic_records(spark, folder), f"{root}/source", job.run_available, SEGMENTS)
    return released(spark, root).drop("topic_partition", "ts_ms")


def broker_release_job(
    spark: SparkSession, folder: str, servers: str | None = None, topic: str | None = None, output: str | None = None
) -> DataFrame:
    """The release job on a topic of several partitions, each with state of its own.

    With ``servers``, the broker's ``topic`` is read and released records go to
    its topic ``output`` as well; otherwise the topic's dump in ``folder`` is read.
    """
    root = new_run_folder(spark, "broker_release")
    if servers:
        stream, publish = read_kafka_topic(spark, servers, topic), lambda rows: write_kafka_topic(rows, servers, output)
    else:
        stream, publish = read_table_stream(spark, folder, "partitioned_records"), None
    release_job(root, publish=publish).run_available(stream)
    return released(spark, root).drop("ts_ms")


def clock_release(root: str, records: int = 0) -> tuple[ArrivalLog, FirstWinsJob]:
    """The release job driven by a clock, in two parts that share the folder ``root``.

    The first is a ``foreachBatch`` handler for the input topic. It logs records with
    the time of their arrival; the second reads the log (see :func:`arrival_stream`) and
    releases records on ticks of its clock.
    """
    def stamped(log: DataFrame) -> tuple[DataFrame, None]:
        return log.select("topic_partition", "seq", "key", F.col(STREAM_TIME).alias("ts_ms"), "value"), None

    return ArrivalLog(f"{root}/arrivals"), FirstWinsJob(root, stamped, "ts_ms long, value long", release="clock", records=records)


def arrival_stream(spark: SparkSession, root: str) -> DataFrame:
    """The log of :func:`clock_release` as a stream."""
    return read_topic_stream(spark, f"{root}/arrivals/records", ArrivalLog.SCHEMA, None)


def clock_release_job(spark: SparkSession, folder: str, until: int = CLOCK_UNTIL_MS) -> DataFrame:
    """Release each key's first record on time after the topic has gone quiet, up to ``until`` (epoch ms)."""
    root = new_run_folder(spark, "clock_release")
    log, job = clock_release(root, read_topic_records(spark, folder).count())
    run_available(read_table_stream(spark, folder, "topic_records"), log, f"{root}/arrivals/checkpoint")
    job.run_available(arrival_stream(spark, root))
    job.tick(spark, until, 0)
    return released(spark, root).select("key", "value", F.col("ts_ms").alias("arrival_ms"), "tick_ms")


def event_release_job(spark: SparkSession, folder: str) -> DataFrame:
    """New events from creation to release: stamped, published to the input topic, released when due.

    Events without a creation time, or created before 1970, are quarantined. Events
    due in the same millisecond share a key and are released as one; ``events`` counts them.
    The clock runs until no record is waiting.
    """
    root = new_run_folder(spark, "event_release")
    events = read_event_models(spark, folder).withColumn("created", F.col("date_time"))
    usable = F.coalesce(epoch_ms("created") >= 0, F.lit(False))
    reason = F.when(F.col("created").isNull(), "no creation time").otherwise("created before 1970")
    write_batch(events.where(~usable).select("event_id", "name", "date_time", "number", reason.alias("reason")), f"{root}/rejected", 0)
    stamped = E.stamp_due(events.where(usable))
    write_batch(stamped.select(
        F.col("event_id").alias("log_offset"), F.col("name").cast("binary").alias("key"),
        be_bytes(epoch_ms("date_time")).alias("value"), F.col("created").alias("record_ts")), f"{root}/topic", 0)

    job = FirstWinsJob(f"{root}/release", _topic_for_release, "ts_ms long, value long", release="clock")
    job.run_available(read_topic_stream(spark, f"{root}/topic", f"{SINK_RECORDS_SCHEMA}, {BATCH} long", None))
    last_due = job.state(spark).agg(F.max("due_ms")).first()[0]
    job.tick(spark, None if last_due is None else last_due + job.tick_ms, 0)

    topic = read_batches(spark, f"{root}/topic", SINK_RECORDS_SCHEMA)
    events_per_key = topic.groupBy(F.col("key").cast("string").alias("key")).agg(F.count(F.lit(1)).alias("events"))
    return released(spark, f"{root}/release").join(events_per_key, "key").select(
        "key", "value", "tick_ms", render_ms("value").alias("value_text"), "events")


def due_time_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every due time that each key has had, with the offsets from and up to which it was the latest."""
    root = new_run_folder(spark, "due_time_history")
    history = DueTimeHistory(root)
    run_available(read_table_stream(spark, folder, "topic_records"), history, f"{root}/checkpoint")
    return history.versions(spark)


def streaming_first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """First-write-wins state kept by a streaming job, read as a table."""
    job = release_job(new_run_folder(spark, "streaming_first_per_key"), None, records=read_topic_records(spark, folder).count())
    job.run_available(read_table_stream(spark, folder, "topic_records"))
    return job.state(spark).select("seq", "key", "ts_ms", "value")


def json_event_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed JSON events merged into a table keyed by name, first arrival wins."""
    root = new_run_folder(spark, "json_event_load")
    job = FirstWinsJob(root, _payloads_for_event_table, "date_time timestamp, number int")
    job.run_available(read_table_stream(spark, folder, "event_payloads"))
    return job.state(spark).select(F.col("key").alias("name"), F.col("seq").alias("log_offset"), "date_time", "number")


def _window_job(spark: SparkSession, folder: str, name: str, parts: int = 1, **settings) -> str:
    root = new_run_folder(spark, name)
    handler = window_handler(root, **settings)

    def run(stream: DataFrame) -> None:
        run_available(stream, handler, f"{root}/checkpoint")

    if parts == 1:
        run(read_table_stream(spark, folder, "topic_records"))
    else:
        replay_segments(read_topic_records(spark, folder), f"{root}/source", run, parts)
    return root


def tumbling_window_job(spark: SparkSession, folder: str) -> DataFrame:
    root = _window_job(spark, folder, "tumbling_window", kind="tumbling", measure="first",
                       size=WINDOW_MS, grace=GRACE_MS)
    return final_windows(spark, root)


def hopping_window_job(spark: SparkSession, folder: str) -> DataFrame:
    root = _window_job(spark, folder, "hopping_window", kind="hopping", measure="first",
                       size=WINDOW_MS, advance=HOP_ADVANCE_MS, grace=HOP_GRACE_MS)
    return final_windows(spark, root)


def sliding_window_job(spark: SparkSession, folder: str) -> DataFrame:
    root = _window_job(spark, folder, "sliding_window", kind="sliding", measure="first",
                       size=SLIDING_DIFF_MS, grace=GRACE_MS)
    return final_windows(spark, root)


def broker_window_job(spark: SparkSession, folder: str, servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Records and first value of each tumbling window over a topic of several partitions.

    Reads the broker's ``topic`` if ``servers`` is given, and its dump in ``folder`` otherwise.
    """
    root = new_run_folder(spark, "broker_window")
    job = window_handler(root, kind="tumbling", measure="count", size=WINDOW_MS, grace=GRACE_MS)
    stream = read_kafka_topic(spark, servers, topic) if servers else read_table_stream(spark, folder, "partitioned_records")
    run_available(stream, job, f"{root}/checkpoint")
    return job.windows(spark)


def _sliding_count_job(spark: SparkSession, folder: str, name: str, parts: int) -> str:
    return _window_job(spark, folder, name, parts, kind="sliding", measure="count",
                       size=SLIDING_DIFF_MS, grace=GRACE_MS, running_total=True)


def sliding_count_total_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final sliding counts of the streaming count job (its totals are a side output)."""
    return final_windows(spark, _sliding_count_job(spark, folder, "sliding_count_total", 1))


def streaming_window_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-count updates as the streaming job published them, per micro-batch."""
    return published_updates(spark, _sliding_count_job(spark, folder, "streaming_window_changelog", SEGMENTS))


def streaming_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of published sliding-count updates, per micro-batch."""
    return running_totals(spark, _sliding_count_job(spark, folder, "streaming_running_total", SEGMENTS))


# --- publishing ------------------------------------------------------------------


def record_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the released records to an output topic folder as wire records."""
    out = new_run_folder(spark, "record_publish")
    rows = record_queries.release_due_once(spark, folder)
    wire = rows.select(
        F.col("key").cast("binary").alias("key"),
        be_bytes("value").alias("value"),
        ms_to_timestamp("tick_ms").alias("record_ts"),
    )
    write_batch(wire, out, 0)
    return read_batches(spark, out, "key binary, value binary, record_ts timestamp").drop(BATCH)


def output_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the output topic with the last record of every key only.

    The compacted topic is a new folder, to which readers can switch once it is
    complete; the old one stays as it is. Records without a key are set aside.
    """
    out = new_run_folder(spark, "output_compaction")
    records = read_sink_records(spark, folder)
    write_batch(one_per_offset(records.where(F.col("key").isNull())), f"{out}/keyless", 0)
    write_batch(latest_per_key(records), f"{out}/topic", 0)
    return read_batches(spark, f"{out}/topic", SINK_RECORDS_SCHEMA).drop(BATCH)


def topic_repartition_job(spark: SparkSession, folder: str, partitions: int = 12) -> DataFrame:
    """Rewrite a topic so that all records of a key lie in one of ``partitions`` partitions again.

    A record's position follows from its old place, so no partition has to be
    sorted as a whole and a record that is sent twice takes the same position.
    Positions ascend with gaps. Keyless records are spread over all partitions.
    """
    out = new_run_folder(spark, "topic_repartition")
    records = one_per_offset(read_partitioned_records(spark, folder))
    old = F.coalesce(records.agg(F.max("topic_partition") + 1).scalar(), F.lit(1))
    place = F.when(F.col("key").isNull(), F.xxhash64("topic_partition", "log_offset")).otherwise(F.xxhash64("key"))
    moved = records.select(
        "topic_partition", "log_offset", F.pmod(place, F.lit(partitions).cast("long")).alias("new_partition"),
        (F.col("log_offset") * old + F.col("topic_partition")).alias("position"), "key", "value", "record_ts")
    write_batch(moved.sortWithinPartitions("new_partition", "position"), out, 0)
    schema = "topic_partition long, log_offset long, new_partition long, position long, key binary, value binary, record_ts timestamp"
    return read_batches(spark, out, schema).drop(BATCH)


def event_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events to the input topic folder; events without a time are quarantined."""
    out = new_run_folder(spark, "event_publish")
    events = read_event_models(spark, folder)
    write_batch(events.where(F.col("date_time").isNull()), f"{out}/quarantine", 0)
    write_batch(E.event_wire(events), f"{out}/topic", 0)
    return read_batches(spark, f"{out}/topic", "event_id bigint, key binary, value binary").drop(BATCH)


def changelog_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sliding-count changelog to a folder in arrival batches.

    Batches are contiguous ``seq`` ranges; rewriting a batch replaces only
    that batch's partition.
    """
    out = new_run_folder(spark, "changelog_publish")
    changes = window_queries.window_changelog(spark, folder)
    offsets = read_topic_records(spark, folder).select(F.col("log_offset").alias("seq"))
    blocks = plan_blocks(offsets, "seq", max_blocks=64)
    if blocks is None:
        batched = changes.withColumn(BATCH, F.lit(0).cast("long"))
    else:
        batched = changes.withColumn(BATCH, blocks.index(F.col("seq")))
    # A task's windows have updates in every batch. Brought together by batch, they make few files and small sorts.
    (
        batched.hint("rebalance", BATCH).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(out)
    )
    schema = "seq bigint, key string, window_start_ms bigint, window_end_ms bigint, value bigint"
    return read_batches(spark, out, schema).drop(BATCH)


def fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Tumbling changelog computed once, written to an output and an audit folder."""
    out = new_run_folder(spark, "fan_out")
    schema = "seq bigint, key string, window_start_ms bigint, window_end_ms bigint, value bigint"
    write_batch(window_queries.tumbling_changelog(spark, folder), f"{out}/output", 0)
    # The audit copy is read from the written output, so the changelog is
    # computed once for both sinks.
    written = read_batches(spark, f"{out}/output", schema).drop(BATCH)
    write_batch(written, f"{out}/audit", 0)
    tagged = [
        read_batches(spark, f"{out}/{sink}", schema).drop(BATCH).select(F.lit(sink).alias("sink"), "*")
        for sink in ("output", "audit")
    ]
    return tagged[0].unionByName(tagged[1])


# --- reference SQL (DuckDB) -------------------------------------------------
# Streaming jobs must end with the same content as their batch definitions.

DELAYED_RELEASE_JOB_SQL = with_ctes(DECODED_TOPIC_CTE, USABLE_KEYED_CTE, KEPT_CTE, body="""
SELECT key, value, ((greatest(ts_ms, value) + 999) // 1000) * 1000 AS tick_ms
FROM kept
WHERE greatest(ts_ms, value) <= (SELECT max(ts_ms) FROM acc) - (((SELECT max(ts_ms) FROM acc) % 1000 + 1000) % 1000)""")
DELAYED_RELEASE_RESTART_SQL = DELAYED_RELEASE_JOB_SQL
CLOCK_RELEASE_JOB_SQL = with_ctes(DECODED_TOPIC_CTE, USABLE_KEYED_CTE, STREAM_TIME_CTE, """
kept AS (SELECT key, arg_min(value, seq) AS value, arg_min(stream_time_ms, seq) AS arrival_ms FROM st GROUP BY key)""", body="""
SELECT key, value, arrival_ms, ((greatest(arrival_ms, value) + 999) // 1000) * 1000 AS tick_ms
FROM kept WHERE greatest(arrival_ms, value) <= 1775088000000""")
EVENT_RELEASE_JOB_SQL = """
WITH e AS (SELECT CAST(floor(epoch_us(date_time) / 1000) AS BIGINT) + 60000 AS value FROM event_models WHERE epoch_us(date_time) >= 0)
SELECT 'T' || value AS key, value, (value + 999) // 1000 * 1000 AS tick_ms,
       strftime(make_timestamp(value * 1000), '%a %b %d %H:%M:%S UTC %Y') AS value_text, count(*) AS events
FROM e GROUP BY value"""
DUE_TIME_HISTORY_JOB_SQL = with_ctes(DECODED_TOPIC_CTE, USABLE_KEYED_CTE, """
marked AS (SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY key ORDER BY seq) AS starts FROM acc),
numbered AS (SELECT *, sum(CAST(starts AS BIGINT)) OVER (PARTITION BY key ORDER BY seq) AS version FROM marked),
versions AS (SELECT key, CAST(version AS BIGINT) AS version, min(value) AS value, min(seq) AS valid_from, count(*) AS records
             FROM numbered GROUP BY ALL)""", body="""
SELECT key, version, value, valid_from, lead(valid_from) OVER (PARTITION BY key ORDER BY version) AS valid_to, records FROM versions""")
_PARTITIONED_CTES = """
WITH raw AS (SELECT topic_partition, log_offset, decode(key) AS key,
                    CAST(floor(epoch_us(record_ts) / 1000) AS BIGINT) AS ts_ms,
                    CAST('0x' || hex(value) AS UBIGINT)::HUGEINT AS u
             FROM partitioned_records WHERE octet_length(value) = 8),
acc AS (SELECT * EXCLUDE u, CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) AS value
        FROM raw WHERE ts_ms >= 0)"""
BROKER_RELEASE_JOB_SQL = _PARTITIONED_CTES.replace("octet_length(value) = 8", "octet_length(value) = 8 AND key IS NOT NULL") + """,
kept AS (SELECT topic_partition, key, arg_min(value, log_offset) AS value,
                greatest(arg_min(ts_ms, log_offset), arg_min(value, log_offset)) AS due FROM acc GROUP BY ALL)
SELECT topic_partition, key, value, ((due + 999) // 1000) * 1000 AS tick_ms
FROM kept WHERE due <= (SELECT max(ts_ms) // 1000 * 1000 FROM acc)"""
# Columns of broker_window_job that don't depend on which partition's first value is shown.
BROKER_WINDOW_COUNTS_SQL = _PARTITIONED_CTES + """,
st AS (SELECT *, ts_ms // 9 * 9 AS s, max(ts_ms) OVER (PARTITION BY topic_partition ORDER BY log_offset) AS stream_time_ms
       FROM (SELECT DISTINCT * FROM acc))
SELECT '1' AS key, s AS window_start_ms, s + 9 AS window_end_ms, count(*) AS records
FROM st WHERE s + 9 > stream_time_ms - 1 GROUP BY s"""
STREAMING_FIRST_PER_KEY_SQL = record_queries.FIRST_PER_KEY_SQL
TUMBLING_WINDOW_JOB_SQL = window_queries.TUMBLING_FIRST_SQL
HOPPING_WINDOW_JOB_SQL = window_queries.HOPPING_FIRST_SQL
SLIDING_WINDOW_JOB_SQL = window_queries.SLIDING_FIRST_SQL
SLIDING_COUNT_TOTAL_JOB_SQL = window_queries.SLIDING_COUNT_SQL
CHANGELOG_PUBLISH_SQL = window_queries.WINDOW_CHANGELOG_SQL

JSON_EVENT_LOAD_JOB_SQL = f"""
SELECT name, min(log_offset) AS log_offset, arg_min(date_time, log_offset) AS date_time,
       arg_min(number, log_offset) AS number
FROM ({event_queries.JSON_INGEST_SQL}) WHERE name IS NOT NULL GROUP BY name"""

_BE_BYTES = "from_hex(lpad(printf('%X', {c}), 16, '0'))"

RECORD_PUBLISH_SQL = f"""
SELECT encode(key) AS key, {_BE_BYTES.format(c='value')} AS value, make_timestamp(tick_ms * 1000) AS record_ts
FROM ({record_queries.RELEASE_DUE_ONCE_SQL})"""

OUTPUT_COMPACTION_JOB_SQL = """
SELECT log_offset, key, value, record_ts FROM (SELECT DISTINCT * FROM sink_records WHERE key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY key ORDER BY log_offset DESC) = 1 AND value IS NOT NULL"""

EVENT_PUBLISH_JOB_SQL = f"""
SELECT event_id, encode(key) AS key, {_BE_BYTES.format(c='value')} AS value
FROM ({event_queries.TO_KEYED_SQL})"""

FAN_OUT_SQL = f"""
SELECT 'output' AS sink, * FROM ({window_queries.TUMBLING_CHANGELOG_SQL})
UNION ALL SELECT 'audit' AS sink, * FROM ({window_queries.TUMBLING_CHANGELOG_SQL})"""
