"""Audits of the release job and of the settings for late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.codecs import be_long, epoch_ms, floor_to, utf8_text
from tickwise.operators import checksums as C
from tickwise.operators import release as R
from tickwise.operators import windows as W
from tickwise.operators.ordered import with_running_sum
from tickwise.operators.records import accepted_records, distinct_records, one_per_offset
from tickwise.plans.common import (
    BACKLOG_FIRST_MS, DECODED_TOPIC_CTE, KEPT_CTE, RETENTION_MS, TICK_MS, UNTIL_MS, USABLE_CTE, USABLE_KEYED_CTE, WINDOW_MS,
    keyed_records, topic, with_ctes,
)
from tickwise.plans.events import RESULT_REPLAY_SQL
from tickwise.plans.records import (
    REJECTED_RECORDS_SQL, RELEASE_DUE_ONCE_SQL, kept_records, rejected_records, release_due_once,
)
from tickwise.plans.windows import GRACE_FILTER_SQL, grace_filter
from tickwise.sources.sinks import ensure_checkpoint_dir
from tickwise.sources.topics import read_sink_records, read_topic_records


def release_reconciliation(spark: SparkSession, folder: str, until: int = UNTIL_MS) -> DataFrame:
    """Releases that the input topic calls for against those in the output topic.

    A key released with another due time than the one stored for it shows up
    twice: its own release is missing and the other one unexpected.
    """
    sink = one_per_offset(read_sink_records(spark, folder)).select(
        utf8_text("key").alias("key"), be_long("value").alias("value"), epoch_ms("record_ts").alias("tick_ms"))
    actual = sink.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return R.reconcile(release_due_once(spark, folder, until), actual)


def release_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of ticks without any release, between the first and the last release."""
    ticks = read_sink_records(spark, folder).select(floor_to(epoch_ms("record_ts"), TICK_MS).alias("tick_ms"))
    return R.missing_ticks(ticks, TICK_MS)


def grace_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """For each grace that some record needs, how many records it accepts and how many it loses."""
    ensure_checkpoint_dir(spark)
    # The checkpoint holds one row per distinct grace, not one per record.
    needed = W.needed_grace(grace_filter(spark, folder), WINDOW_MS).checkpoint()
    total = needed.agg(F.sum("records")).scalar()
    return with_running_sum(needed, "records", ["grace_ms"], "accepted_records").select(
        "grace_ms", "records", "accepted_records", (total - F.col("accepted_records")).alias("late_records"))


def release_audit_history(
    spark: SparkSession, folder: str, first_tick: int = BACKLOG_FIRST_MS, last_tick: int = UNTIL_MS
) -> DataFrame:
    """For each stored key, from when to when the release job skipped it and accepted it, over four weeks of ticks."""
    return R.release_history(kept_records(spark, folder), first_tick, last_tick, TICK_MS)


def traffic_peaks(spark: SparkSession, folder: str, length: int = RETENTION_MS) -> DataFrame:
    """For each day, the ``length`` ms in which most records arrived; the earliest of equally full ones."""
    times = distinct_records(accepted_records(topic(spark, folder), keyed=False).select("seq", "ts_ms")).select("ts_ms")
    end = F.col("ts_ms")
    day = F.to_date(F.timestamp_millis(end)).alias("day")
    fullest = W.trailing_counts(times, length).groupBy(day).agg(F.max(F.struct("records", (-end).alias("before"))).alias("top"))
    return fullest.select("day", (-F.col("top.before") - F.lit(length)).alias(W.START), (-F.col("top.before")).alias(W.END), "top.records")


def producer_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each producer named in the record headers: its records, how many are unusable or late, and the largest lag."""
    named = F.filter("headers", lambda h: h["key"] == "producer")
    producer = utf8_text(F.when(F.size(named) > 0, F.element_at(named, -1)["value"])).alias("producer")
    records = read_topic_records(spark, folder).select(F.col("log_offset").alias("seq"), producer).distinct()
    unusable = rejected_records(spark, folder).select("seq", F.lit(1).alias("unusable"))
    judged = grace_filter(spark, folder).select("seq", "late", (F.col(W.ST) - F.col("ts_ms")).alias("lag"))
    return records.join(unusable, "seq", "left").join(judged, "seq", "left").groupBy("producer").agg(
        F.count(F.lit(1)).alias("records"), F.count("unusable").alias("unusable_records"),
        F.count_if("late").alias("late_records"), F.max("lag").alias("max_lag_ms"))


def key_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """One checksum of each key's values in arrival order, to compare two copies of a topic."""
    return C.key_checksums(keyed_records(spark, folder))


# --- reference SQL (DuckDB) -------------------------------------------------

RELEASE_RECONCILIATION_SQL = f"""
WITH expected AS ({RELEASE_DUE_ONCE_SQL}),
actual AS (SELECT key, value, min(tick_ms) AS first_ms, count(*) AS n FROM ({RESULT_REPLAY_SQL})
           WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, value)
SELECT coalesce(e.key, a.key) AS key, coalesce(e.value, a.value) AS value, e.tick_ms AS expected_tick_ms,
       a.first_ms AS first_release_ms, coalesce(a.n, 0) AS releases,
       CASE WHEN a.n IS NULL THEN 'missing' WHEN e.tick_ms IS NULL THEN 'unexpected' ELSE 'released' END AS status
FROM expected e FULL JOIN actual a ON e.key = a.key AND e.value = a.value"""

RELEASE_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT CAST(floor(epoch_us(record_ts) / 1000000) AS BIGINT) * 1000 AS tick FROM sink_records),
n AS (SELECT tick, lead(tick) OVER (ORDER BY tick) AS following FROM t)
SELECT tick + 1000 AS first_missing_ms, following - 1000 AS last_missing_ms,
       (following - tick) // 1000 - 1 AS missing_ticks
FROM n WHERE following > tick + 1000"""

GRACE_TUNING_SQL = f"""
WITH g AS (SELECT greatest(0, stream_time_ms - window_start_ms - 8) AS grace_ms FROM ({GRACE_FILTER_SQL}))
SELECT DISTINCT grace_ms, (SELECT count(*) FROM g b WHERE b.grace_ms = a.grace_ms) AS records,
       (SELECT count(*) FROM g b WHERE b.grace_ms <= a.grace_ms) AS accepted_records,
       (SELECT count(*) FROM g b WHERE b.grace_ms > a.grace_ms) AS late_records
FROM g a"""

# Each stretch of ticks is found by its ends; no tick is written out.
RELEASE_AUDIT_HISTORY_SQL = with_ctes(DECODED_TOPIC_CTE, USABLE_KEYED_CTE, KEPT_CTE, """
r AS (SELECT key, value, greatest(ts_ms, 1772409600000)::HUGEINT AS a, greatest(value, ts_ms, 1772409600000)::HUGEINT AS d FROM kept),
t AS (SELECT key, value, (a + 999) // 1000 * 1000 AS a, (d + 999) // 1000 * 1000 AS d FROM r),
runs AS (SELECT key, 'skipped' AS decision, value, a AS lo, least(d - 1000, 1774828800000) AS hi FROM t
         UNION ALL SELECT key, 'accepted', value, d, 1774828800000 FROM t)""", body="""
SELECT key, decision, value, lo::BIGINT AS first_tick_ms, hi::BIGINT AS last_tick_ms, ((hi - lo) // 1000 + 1)::BIGINT AS ticks
FROM runs WHERE lo <= hi""")

TRAFFIC_PEAKS_SQL = with_ctes(DECODED_TOPIC_CTE, USABLE_CTE, """
w AS (SELECT ts_ms, count(*) OVER (ORDER BY ts_ms RANGE BETWEEN 300000 PRECEDING AND CURRENT ROW) AS records FROM acc)""", body="""
SELECT day, t - 300000 AS window_start_ms, t AS window_end_ms, records
FROM (SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, max(records) AS records, arg_max(ts_ms, (records, -ts_ms)) AS t
      FROM w GROUP BY day)""")

KEY_CHECKSUMS_SQL = with_ctes(DECODED_TOPIC_CTE, USABLE_KEYED_CTE, """
r AS (SELECT key, count(*) AS records,
             list_reduce(list(value::HUGEINT ORDER BY seq), lambda c, v: (31 * c + v) % 18446744073709551616) AS c
      FROM acc GROUP BY key),
m AS (SELECT key, records, (c % 18446744073709551616 + 18446744073709551616) % 18446744073709551616 AS c FROM r)""", body="""
SELECT key, records, CAST(CASE WHEN c >= 9223372036854775808 THEN c - 18446744073709551616 ELSE c END AS BIGINT) AS checksum FROM m""")

PRODUCER_HEALTH_REPORT_SQL = f"""
WITH r AS (SELECT log_offset AS seq, any_value(headers) AS h FROM topic_records GROUP BY log_offset),
p AS (SELECT seq, try(decode(list_filter(h, lambda x: x.key = 'producer')[-1].value)) AS producer FROM r)
SELECT producer, count(*) AS records, count(u.seq) AS unusable_records,
       count(*) FILTER (WHERE g.late) AS late_records, max(g.stream_time_ms - g.ts_ms) AS max_lag_ms
FROM p LEFT JOIN ({REJECTED_RECORDS_SQL}) u ON u.seq = p.seq LEFT JOIN ({GRACE_FILTER_SQL}) g ON g.seq = p.seq
GROUP BY producer"""
