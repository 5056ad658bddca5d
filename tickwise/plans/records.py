"""Record-level queries over the input topic: scans, quarantine, per-key state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.codecs import be_bytes, ms_to_timestamp, render_ms
from tickwise.operators import release as R
from tickwise.operators.ordered import with_position
from tickwise.operators.records import (
    distinct_records,
    partitioned_scan,
    producer_retries as retries,
    record_scan as scan,
    rejected_records as rejects,
    rekey as rekey_records,
    wire_split,
)
from tickwise.plans.common import (
    DECODED_TOPIC_CTE,
    KEPT_CTE,
    USABLE_KEYED_CTE,
    with_ctes,
    BACKLOG_FIRST_MS,
    BACKLOG_STEP_MS,
    DUE_AS_OF_MS,
    REPEAT_FIRST_TICK_MS,
    TICK_MS,
    UNTIL_MS,
    keyed_records,
    topic,
)
from tickwise.sources.sinks import new_run_folder, write_table
from tickwise.sources.topics import read_kafka_topic, read_partitioned_records, read_topic_records


def record_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The input topic as typed records, one row per log offset."""
    return scan(read_topic_records(spark, folder))


def kafka_record_scan(
    spark: SparkSession, folder: str, servers: str | None = None, topic: str | None = None
) -> DataFrame:
    """A topic with several partitions as typed records in one order.

    Offsets count within a partition, so records are ordered by record time,
    then partition and offset. With ``servers`` and ``topic`` the broker's
    topic is read, otherwise its dump in ``folder``.
    """
    raw = read_kafka_topic(spark, servers, topic, stream=False) if servers else read_partitioned_records(spark, folder)
    order = ["ts_ms", "topic_partition", "log_offset"]
    placed = with_position(partitioned_scan(raw), order, f"{new_run_folder(spark, 'kafka_record_scan')}/records")
    return placed.select("seq", "topic_partition", "log_offset", "key", "ts_ms", "value")


def rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Every record under the constant key ``'1'``; nothing is dropped."""
    return rekey_records(record_scan(spark, folder)).select("seq", "key", "ts_ms", "value")


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    return rejects(read_topic_records(spark, folder))


def wire_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bulk load: accepted records to a table, raw rejects to a quarantine table.

    Returns the accepted table as written.
    """
    out = out or new_run_folder(spark, "wire_ingest")
    good, bad = wire_split(read_topic_records(spark, folder))
    write_table(good, f"{out}/records")
    write_table(bad, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/records")


def wire_export(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records back in wire form; the inverse of the bulk load."""
    good, _ = wire_split(read_topic_records(spark, folder))
    return good.select(
        "seq",
        F.col("key").cast("binary").alias("key"),
        be_bytes("value").alias("value"),
        ms_to_timestamp("ts_ms").alias("record_ts"),
    )


def first_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """First value by arrival per key over the whole topic; keyless is a group."""
    decoded = topic(spark, folder).where(F.col("value").isNotNull())  # copies change no minimum
    return decoded.groupBy("key").agg(F.min("seq").alias("seq"), F.min_by("value", "seq").alias("value"))


def count_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a decodable value per key; keyless records form one group."""
    decoded = scan(read_topic_records(spark, folder)).where(F.col("value").isNotNull())
    return decoded.groupBy("key").agg(F.count(F.lit(1)).alias("records"))


def producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated sends: later records identical to an earlier one (headers included)."""
    return retries(read_topic_records(spark, folder))


# --- first-write-wins state and release ------------------------------------


def kept_records(spark: SparkSession, folder: str) -> DataFrame:
    """First-write-wins state: the first usable record of every key."""
    return R.first_per_key(keyed_records(spark, folder))


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return kept_records(spark, folder).select("seq", "key", "ts_ms", "value")


def shadowed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Later records of stored keys, which first-write-wins ignores."""
    return R.shadowed_records(distinct_records(keyed_records(spark, folder)))


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return R.key_collisions(distinct_records(keyed_records(spark, folder)))


def render_time(spark: SparkSession, folder: str) -> DataFrame:
    """Stored due times as readable UTC log text."""
    kept = kept_records(spark, folder)
    return kept.select("key", "value", render_ms("value").alias("value_text"))


def release_due_once(spark: SparkSession, folder: str, until: int = UNTIL_MS) -> DataFrame:
    """First due tick of every stored key, up to ``until``."""
    return R.release_once(kept_records(spark, folder), until, TICK_MS).select("key", "value", "tick_ms")


def release_due_repeat(
    spark: SparkSession, folder: str, first_tick: int = REPEAT_FIRST_TICK_MS, last_tick: int = UNTIL_MS
) -> DataFrame:
    return R.release_repeat(kept_records(spark, folder), first_tick, last_tick, TICK_MS)


def release_audit(
    spark: SparkSession, folder: str, first_tick: int = REPEAT_FIRST_TICK_MS, last_tick: int = UNTIL_MS
) -> DataFrame:
    return R.release_audit(kept_records(spark, folder), first_tick, last_tick, TICK_MS)


def release_lag(spark: SparkSession, folder: str, until: int = UNTIL_MS) -> DataFrame:
    """How long after its due time each released key was released."""
    released = R.release_once(kept_records(spark, folder), until, TICK_MS)
    return released.select(
        "key",
        "value",
        "ts_ms",
        "tick_ms",
        # Null where the difference leaves 64 bits (due times near the minimum).
        F.try_subtract("tick_ms", "value").alias("lag_ms"),
        (F.col("value") < F.col("ts_ms")).alias("overdue"),
    )


def release_backlog(
    spark: SparkSession,
    folder: str,
    first_tick: int = BACKLOG_FIRST_MS,
    last_tick: int = UNTIL_MS,
    step: int = BACKLOG_STEP_MS,
) -> DataFrame:
    """Stored, due and waiting keys on each tick of an hourly grid."""
    ticks = spark.range(first_tick, last_tick + 1, step).select(F.col("id").alias("tick_ms"))
    return R.release_backlog(kept_records(spark, folder), ticks, first_tick, last_tick, step)


def due_filter(spark: SparkSession, folder: str, as_of: int = DUE_AS_OF_MS) -> DataFrame:
    return R.due_filter(kept_records(spark, folder), as_of)


# --- reference SQL (DuckDB) -------------------------------------------------
_D = DECODED_TOPIC_CTE
_RENDER = "'%a %b %d %H:%M:%S UTC %Y'"

RECORD_SCAN_SQL = with_ctes(_D, body="SELECT seq, key, ts_ms, value, value_bytes FROM dec")

KAFKA_RECORD_SCAN_SQL = """
WITH one AS (SELECT DISTINCT topic_partition, log_offset, decode(key) AS key,
                    CAST(floor(epoch_us(record_ts) / 1000) AS BIGINT) AS ts_ms,
                    CASE WHEN octet_length(value) = 8 THEN CAST('0x' || hex(value) AS UBIGINT)::HUGEINT END AS u
             FROM partitioned_records)
SELECT row_number() OVER (ORDER BY ts_ms, topic_partition, log_offset) AS seq, topic_partition, log_offset, key, ts_ms,
       CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) AS value
FROM one"""

REKEY_SQL = with_ctes(_D, body="SELECT seq, '1' AS key, ts_ms, value FROM dec")

REJECTED_RECORDS_SQL = with_ctes(_D, body="""
SELECT * FROM (
    SELECT seq,
           CASE WHEN value_bytes IS NULL THEN 'null_value'
                WHEN value_bytes <> 8 THEN 'bad_length'
                WHEN ts_ms < 0 THEN 'bad_time'
                WHEN key IS NULL THEN 'null_key' END AS reason,
           value_bytes
    FROM dec) WHERE reason IS NOT NULL""")

WIRE_INGEST_SQL = with_ctes(_D, body="""
SELECT seq, key, ts_ms, value FROM dec
WHERE value IS NOT NULL AND key_ok AND ts_ms >= 0""")

WIRE_EXPORT_SQL = with_ctes(_D, body="""
SELECT d.seq, r.key, r.value, make_timestamp(d.ts_ms * 1000) AS record_ts
FROM dec d JOIN raw r ON r.log_offset = d.seq
WHERE d.value IS NOT NULL AND d.key_ok AND d.ts_ms >= 0""")

FIRST_REDUCE_SQL = with_ctes(_D, body="""
SELECT key, min(seq) AS seq, arg_min(value, seq) AS value
FROM dec WHERE value IS NOT NULL GROUP BY key""")

COUNT_RECORDS_SQL = with_ctes(_D, body="""
SELECT key, count(*) AS records FROM dec WHERE value IS NOT NULL GROUP BY key""")

FIRST_PER_KEY_SQL = with_ctes(_D, USABLE_KEYED_CTE, KEPT_CTE, body="SELECT seq, key, ts_ms, value FROM kept")

SHADOWED_RECORDS_SQL = with_ctes(_D, USABLE_KEYED_CTE, KEPT_CTE, body="""
SELECT a.seq, a.key, a.ts_ms, a.value, k.seq AS kept_seq, k.value AS kept_value,
       a.value = k.value AS same_value
FROM acc a JOIN kept k ON a.key = k.key WHERE a.seq <> k.seq""")

KEY_COLLISIONS_SQL = with_ctes(_D, USABLE_KEYED_CTE, body="""
SELECT key, count(*) AS records, count(DISTINCT value) AS distinct_values,
       arg_min(value, seq) AS kept_value, count(DISTINCT value) - 1 AS lost_values
FROM acc GROUP BY key HAVING count(DISTINCT value) >= 2""")

RENDER_TIME_SQL = with_ctes(_D, USABLE_KEYED_CTE, KEPT_CTE, body=f"""
SELECT key, value,
       CASE WHEN value BETWEEN -62135596800000 AND 253402300799999
            THEN strftime(make_timestamp(value * 1000), {_RENDER}) END AS value_text
FROM kept""")

RELEASE_DUE_ONCE_SQL = with_ctes(_D, USABLE_KEYED_CTE, KEPT_CTE, body="""
SELECT key, value, ((greatest(ts_ms, value) + 999) // 1000) * 1000 AS tick_ms
FROM kept WHERE greatest(ts_ms, value) <= 1774828800000""")

RELEASE_DUE_REPEAT_SQL = with_ctes(_D, USABLE_KEYED_CTE, KEPT_CTE, body="""
SELECT k.key, k.value, t.tick_ms
FROM kept k JOIN (SELECT range AS tick_ms FROM range(1774828795000, 1774828800001, 1000)) t
  ON greatest(k.ts_ms, k.value) <= t.tick_ms""")

RELEASE_AUDIT_SQL = with_ctes(_D, USABLE_KEYED_CTE, KEPT_CTE, body="""
SELECT k.key, k.value, t.tick_ms,
       CASE WHEN k.value <= t.tick_ms THEN 'accepted' ELSE 'skipped' END AS decision
FROM kept k JOIN (SELECT range AS tick_ms FROM range(1774828795000, 1774828800001, 1000)) t
  ON k.ts_ms <= t.tick_ms""")

RELEASE_LAG_SQL = with_ctes(_D, USABLE_KEYED_CTE, KEPT_CTE, body="""
SELECT key, value, ts_ms, tick_ms,
       CASE WHEN CAST(tick_ms AS HUGEINT) - value <= 9223372036854775807 THEN tick_ms - value END AS lag_ms,
       value < ts_ms AS overdue FROM (
    SELECT key, value, ts_ms, ((greatest(ts_ms, value) + 999) // 1000) * 1000 AS tick_ms
    FROM kept WHERE greatest(ts_ms, value) <= 1774828800000)""")

RELEASE_BACKLOG_SQL = with_ctes(_D, USABLE_KEYED_CTE, KEPT_CTE, body="""
SELECT t.tick_ms,
       count(k.key) AS stored,
       count(k.key) FILTER (WHERE k.value <= t.tick_ms) AS due,
       count(k.key) FILTER (WHERE k.value > t.tick_ms) AS waiting
FROM (SELECT range AS tick_ms FROM range(1772409600000, 1774828800001, 3600000)) t
LEFT JOIN kept k ON k.ts_ms <= t.tick_ms
GROUP BY t.tick_ms""")

DUE_FILTER_SQL = with_ctes(_D, USABLE_KEYED_CTE, KEPT_CTE, body="""
SELECT key, value, CAST(1773014400000 AS BIGINT) AS tick_ms FROM kept WHERE value <= 1773014400000""")

PRODUCER_RETRIES_SQL = """
WITH d AS (SELECT log_offset, any_value(key) AS key, any_value(value) AS value,
                  any_value(record_ts) AS record_ts, any_value(headers) AS headers
           FROM topic_records GROUP BY log_offset),
f AS (SELECT key, value, record_ts, headers, min(log_offset) AS first_seq, count(*) AS attempts
      FROM d GROUP BY key, value, record_ts, headers)
SELECT d.log_offset AS seq, decode(d.key) AS key, CAST(floor(epoch_us(d.record_ts) / 1000) AS BIGINT) AS ts_ms,
       CASE WHEN octet_length(d.value) = 8 THEN CAST(
           CASE WHEN CAST('0x' || hex(d.value) AS UBIGINT) >= 9223372036854775808
                THEN CAST(CAST('0x' || hex(d.value) AS UBIGINT) AS HUGEINT) - 18446744073709551616
                ELSE CAST(CAST('0x' || hex(d.value) AS UBIGINT) AS HUGEINT) END AS BIGINT) END AS value,
       f.first_seq, f.attempts
FROM d JOIN f ON d.key IS NOT DISTINCT FROM f.key AND d.value IS NOT DISTINCT FROM f.value
     AND d.record_ts IS NOT DISTINCT FROM f.record_ts AND d.headers IS NOT DISTINCT FROM f.headers
WHERE d.log_offset > f.first_seq"""
