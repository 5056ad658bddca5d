"""Window queries over the input topic.

The ``*_first``/``*_count`` queries put every record under the constant key
``'1'`` as the service's window topologies do; the ``*_per_key`` forms keep the
record's own key. Late records are judged by topic-wide stream time in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import windows as W
from tickwise.operators.ordered import plan_blocks, with_running_sum, with_stream_time
from tickwise.operators.records import accepted_records, distinct_records
from tickwise.plans.common import (
    DECODED_TOPIC_CTE,
    STREAM_TIME_CTE,
    USABLE_CTE,
    USABLE_KEYED_CTE,
    with_ctes,
    GRACE_MS,
    HOP_ADVANCE_MS,
    HOP_GRACE_MS,
    MINUTE_MS,
    RETENTION_MS,
    SLIDING_DIFF_MS,
    WINDOW_MS,
    keyed_records,
    latest_time,
    timed_records,
    topic,
    topic_tasks,
)
from tickwise.functions.codecs import floor_to
from tickwise.sources.sinks import new_run_folder, write_table
from tickwise.sources.topics import read_topic_records


def tumbling_first(spark: SparkSession, folder: str) -> DataFrame:
    return W.tumbling_first(timed_records(spark, folder, False), WINDOW_MS, GRACE_MS)


def tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    return W.tumbling_count(timed_records(spark, folder, False), WINDOW_MS, GRACE_MS)


def tumbling_first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return W.tumbling_first(timed_records(spark, folder, True), WINDOW_MS, GRACE_MS)


def tumbling_count_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return W.tumbling_count(timed_records(spark, folder, True), WINDOW_MS, GRACE_MS)


def hopping_first(spark: SparkSession, folder: str) -> DataFrame:
    return W.hopping_first(timed_records(spark, folder, False), WINDOW_MS, HOP_ADVANCE_MS, HOP_GRACE_MS, topic_tasks(spark, folder))


def hopping_count(spark: SparkSession, folder: str) -> DataFrame:
    return W.hopping_count(timed_records(spark, folder, False), WINDOW_MS, HOP_ADVANCE_MS, HOP_GRACE_MS, topic_tasks(spark, folder))


def hopping_first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return W.hopping_first(timed_records(spark, folder, True), WINDOW_MS, HOP_ADVANCE_MS, HOP_GRACE_MS, topic_tasks(spark, folder))


def hopping_count_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return W.hopping_count(timed_records(spark, folder, True), WINDOW_MS, HOP_ADVANCE_MS, HOP_GRACE_MS, topic_tasks(spark, folder))


def sliding_first(spark: SparkSession, folder: str) -> DataFrame:
    return W.sliding_first(timed_records(spark, folder, False), SLIDING_DIFF_MS, GRACE_MS, topic_tasks(spark, folder))


def sliding_count(spark: SparkSession, folder: str) -> DataFrame:
    return W.sliding_count(timed_records(spark, folder, False), SLIDING_DIFF_MS, GRACE_MS, topic_tasks(spark, folder))


def sliding_first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return W.sliding_first(timed_records(spark, folder, True), SLIDING_DIFF_MS, GRACE_MS, topic_tasks(spark, folder))


def sliding_count_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return W.sliding_count(timed_records(spark, folder, True), SLIDING_DIFF_MS, GRACE_MS, topic_tasks(spark, folder))


def grace_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable record, keyless ones included, with its tumbling window,
    stream time at arrival and whether it came too late for the window."""
    records = accepted_records(topic(spark, folder), keyed=False).select("seq", "key", "ts_ms", "value")
    blocks = plan_blocks(read_topic_records(spark, folder), "log_offset")
    flagged = W.late_records(with_stream_time(records, blocks=blocks), WINDOW_MS, GRACE_MS)
    return flagged.select("seq", "key", "ts_ms", "value", W.START, W.ST, "late")


def late_drops_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Late records per tumbling window and the largest lag among them."""
    late = grace_filter(spark, folder).where(F.col("late"))
    return (
        late.groupBy(W.START)
        .agg(
            F.count(F.lit(1)).alias("late_records"),
            F.max(F.col(W.ST) - F.col("ts_ms")).alias("max_lag_ms"),
        )
        .select(W.START, (F.col(W.START) + F.lit(WINDOW_MS)).alias(W.END), "late_records", "max_lag_ms")
    )


def tumbling_changelog(spark: SparkSession, folder: str) -> DataFrame:
    members = W.tumbling_members(timed_records(spark, folder, False), WINDOW_MS, GRACE_MS)
    return W.first_changelog(members, WINDOW_MS)


def hopping_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return W.hopping_changelog(timed_records(spark, folder, False), WINDOW_MS, HOP_ADVANCE_MS, HOP_GRACE_MS, topic_tasks(spark, folder))


def window_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every update of the sliding-window counts, unmerged."""
    return W.sliding_changelog(timed_records(spark, folder, False), SLIDING_DIFF_MS, GRACE_MS, tasks=topic_tasks(spark, folder))


def sliding_count_changelog_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every update of the sliding-window counts of each record key, unmerged."""
    return W.sliding_changelog(timed_records(spark, folder, True), SLIDING_DIFF_MS, GRACE_MS, tasks=topic_tasks(spark, folder))


def sliding_first_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return W.sliding_changelog(timed_records(spark, folder, False), SLIDING_DIFF_MS, GRACE_MS, "first", topic_tasks(spark, folder))


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative sum of all sliding-count updates in changelog order."""
    # The prefix sum reads the changelog three times (block sizes, block
    # sums, final pass); it is worked out once and stored as a table, whose
    # columns take far less space than the rows of a checkpoint.
    stored = new_run_folder(spark, "running_total")
    write_table(window_changelog(spark, folder).select("seq", W.START, W.END, "value"), stored)
    changes = spark.read.schema(f"seq long, {W.START} long, {W.END} long, value long").parquet(stored)
    return with_running_sum(changes, "value", ["seq", W.START]).select(
        "seq", W.START, W.END, "value", "running_total"
    )


def retained_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Tumbling first values whose window starts within retention of the latest time."""
    timed = timed_records(spark, folder, False)
    return W.retained(W.tumbling_first(timed, WINDOW_MS, GRACE_MS), latest_time(spark, folder), RETENTION_MS)


def retained_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    timed = timed_records(spark, folder, False)
    return W.retained(W.sliding_count(timed, SLIDING_DIFF_MS, GRACE_MS, topic_tasks(spark, folder)), latest_time(spark, folder), RETENTION_MS)


def group_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Records and first value per key and one-minute tumbling window, no grace."""
    records = distinct_records(keyed_records(spark, folder))
    start = floor_to(F.col("ts_ms"), MINUTE_MS)
    return (
        records.withColumn(W.START, start)
        .groupBy("key", W.START)
        .agg(F.count(F.lit(1)).alias("records"), F.min_by("value", "seq").alias("first_value"))
        .select("key", W.START, (F.col(W.START) + F.lit(MINUTE_MS)).alias(W.END), "records", "first_value")
    )


# --- reference SQL (DuckDB) -------------------------------------------------
# ``_windows_sql(per_key)`` builds the shared CTEs: usable records (keyed or
# all), stream time, and the record key used for grouping ('1' when every
# record is re-keyed).


def _base(per_key: bool) -> list[str]:
    usable = USABLE_KEYED_CTE if per_key else USABLE_CTE
    key = "key" if per_key else "'1'"
    return [
        DECODED_TOPIC_CTE,
        usable,
        STREAM_TIME_CTE,
        f"\nkst AS (SELECT seq, {key} AS key, ts_ms, value, stream_time_ms FROM st)",
    ]


# Tumbling members: window start s = 9 * floor(t / 9), open while s + 9 > st - 1.
_TUMBLING = """
tm AS (SELECT * FROM (SELECT *, ts_ms - (((ts_ms % 9) + 9) % 9) AS s FROM kst)
       WHERE s + 9 > stream_time_ms - 1)"""
# Hopping members: starts t - 8 .. t, open while s + 9 > st.
_HOPPING = """
hm AS (SELECT * FROM (SELECT *, unnest(range(ts_ms - 8, ts_ms + 1)) AS s FROM kst)
       WHERE s + 9 > stream_time_ms)"""
# Sliding windows [s, s + 9]: starts defined at t - 9 and t + 1, members by a
# range join, birth at the later of first definer and first member, and a
# member counted when s + 9 > st(max(seq_m, born)) - 1.
_SLIDING = """
starts AS (SELECT key, s, min(seq) AS def_seq FROM (
               SELECT key, ts_ms - 9 AS s, seq FROM kst
               UNION ALL SELECT key, ts_ms + 1 AS s, seq FROM kst)
           GROUP BY key, s),
mem AS (SELECT d.key, d.s, d.def_seq, x.seq, x.value
        FROM starts d JOIN kst x
          ON x.key = d.key AND x.ts_ms >= d.s AND x.ts_ms <= d.s + 9),
born AS (SELECT key, s, greatest(any_value(def_seq), min(seq)) AS born FROM mem GROUP BY key, s),
counted AS (SELECT m.key, m.s, m.seq, m.value
            FROM mem m JOIN born b ON b.key = m.key AND b.s = m.s
            JOIN st u ON u.seq = greatest(m.seq, b.born)
            WHERE m.s + 9 > u.stream_time_ms - 1)"""
# Sliding updates: at birth and at each later member, while s + 9 > st(u) - 1;
# the value at u covers every member with seq <= u.
_SLIDING_UPDATES = """
upd AS (SELECT key, s, born AS u FROM born
        UNION SELECT m.key, m.s, m.seq FROM mem m JOIN born b ON b.key = m.key AND b.s = m.s
        WHERE m.seq > b.born),
live AS (SELECT upd.* FROM upd JOIN st x ON x.seq = upd.u WHERE upd.s + 9 > x.stream_time_ms - 1)"""


def _fixed_sql(members: str, name: str, per_key: bool, measure: str) -> str:
    return with_ctes(*_base(per_key), members, body=f"""
SELECT key, s AS window_start_ms, s + 9 AS window_end_ms, {measure} AS value
FROM {name} GROUP BY key, s""")


def _sliding_sql(per_key: bool, measure: str) -> str:
    return with_ctes(*_base(per_key), _SLIDING, body=f"""
SELECT key, s AS window_start_ms, s + 9 AS window_end_ms, {measure} AS value
FROM counted GROUP BY key, s""")


def _sliding_changelog_sql(measure: str, per_key: bool = False) -> str:
    return with_ctes(*_base(per_key), _SLIDING, _SLIDING_UPDATES, body=f"""
SELECT l.u AS seq, l.key, l.s AS window_start_ms, l.s + 9 AS window_end_ms, {measure} AS value
FROM live l JOIN mem m ON m.key = l.key AND m.s = l.s AND m.seq <= l.u
GROUP BY l.key, l.s, l.u""")


_FIRST = "arg_min(value, seq)"
_COUNT = "count(*)"

TUMBLING_FIRST_SQL = _fixed_sql(_TUMBLING, "tm", False, _FIRST)
TUMBLING_COUNT_SQL = _fixed_sql(_TUMBLING, "tm", False, _COUNT)
TUMBLING_FIRST_PER_KEY_SQL = _fixed_sql(_TUMBLING, "tm", True, _FIRST)
TUMBLING_COUNT_PER_KEY_SQL = _fixed_sql(_TUMBLING, "tm", True, _COUNT)
HOPPING_FIRST_SQL = _fixed_sql(_HOPPING, "hm", False, _FIRST)
HOPPING_COUNT_SQL = _fixed_sql(_HOPPING, "hm", False, _COUNT)
HOPPING_FIRST_PER_KEY_SQL = _fixed_sql(_HOPPING, "hm", True, _FIRST)
HOPPING_COUNT_PER_KEY_SQL = _fixed_sql(_HOPPING, "hm", True, _COUNT)
SLIDING_FIRST_SQL = _sliding_sql(False, _FIRST)
SLIDING_COUNT_SQL = _sliding_sql(False, _COUNT)
SLIDING_FIRST_PER_KEY_SQL = _sliding_sql(True, _FIRST)
SLIDING_COUNT_PER_KEY_SQL = _sliding_sql(True, _COUNT)

WINDOW_CHANGELOG_SQL = _sliding_changelog_sql("count(*)")
SLIDING_COUNT_CHANGELOG_PER_KEY_SQL = _sliding_changelog_sql("count(*)", True)
SLIDING_FIRST_CHANGELOG_SQL = _sliding_changelog_sql("arg_min(m.value, m.seq)")

TUMBLING_CHANGELOG_SQL = with_ctes(*_base(False), _TUMBLING, body="""
SELECT seq, key, s AS window_start_ms, s + 9 AS window_end_ms,
       first_value(value) OVER (PARTITION BY s ORDER BY seq) AS value
FROM tm""")

HOPPING_CHANGELOG_SQL = with_ctes(*_base(False), _HOPPING, body="""
SELECT seq, key, s AS window_start_ms, s + 9 AS window_end_ms,
       first_value(value) OVER (PARTITION BY s ORDER BY seq) AS value
FROM hm""")

RUNNING_TOTAL_SQL = f"""
SELECT seq, window_start_ms, window_end_ms, value,
       CAST(sum(value) OVER (ORDER BY seq, window_start_ms
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM ({WINDOW_CHANGELOG_SQL})"""

RETAINED_WINDOWS_SQL = f"""
SELECT * FROM ({TUMBLING_FIRST_SQL}) w
WHERE window_start_ms > (SELECT max(ts_ms) FROM ({with_ctes(DECODED_TOPIC_CTE, USABLE_CTE, body='SELECT ts_ms FROM acc')})) - 300000"""

RETAINED_SLIDING_COUNTS_SQL = f"""
SELECT * FROM ({SLIDING_COUNT_SQL}) w
WHERE window_start_ms > (SELECT max(ts_ms) FROM ({with_ctes(DECODED_TOPIC_CTE, USABLE_CTE, body='SELECT ts_ms FROM acc')})) - 300000"""

GRACE_FILTER_SQL = with_ctes(DECODED_TOPIC_CTE, USABLE_CTE, STREAM_TIME_CTE, body="""
SELECT seq, key, ts_ms, value, s AS window_start_ms, stream_time_ms,
       NOT (s + 9 > stream_time_ms - 1) AS late
FROM (SELECT *, ts_ms - (((ts_ms % 9) + 9) % 9) AS s FROM st)""")

LATE_DROPS_PER_WINDOW_SQL = f"""
SELECT window_start_ms, window_start_ms + 9 AS window_end_ms, count(*) AS late_records,
       max(stream_time_ms - ts_ms) AS max_lag_ms
FROM ({GRACE_FILTER_SQL}) WHERE late GROUP BY window_start_ms"""

GROUP_BY_KEY_SQL = with_ctes(DECODED_TOPIC_CTE, USABLE_KEYED_CTE, body="""
SELECT key, s AS window_start_ms, s + 60000 AS window_end_ms, count(*) AS records,
       arg_min(value, seq) AS first_value
FROM (SELECT *, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS s FROM acc)
GROUP BY key, s""")
