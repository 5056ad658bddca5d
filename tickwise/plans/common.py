"""Shared inputs and settings of the service's queries.

The window sizes, grace periods, retention and tick are the service defaults:
9 ms windows with 1 ms grace, 1 ms hops, five minutes of retention and a
one-second release tick. Report ranges are arguments of the
query functions; the defaults cover the four weeks of March 2026 that the
topic dumps hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.ordered import plan_blocks, with_stream_time
from tickwise.operators.records import accepted_records, decode_records, rekey
from tickwise.operators.windows import window_tasks
from tickwise.sources.topics import read_topic_records

# Window settings of the service, in milliseconds.
WINDOW_MS = 9
GRACE_MS = 1
HOP_ADVANCE_MS = 1
HOP_GRACE_MS = 0
SLIDING_DIFF_MS = 9
RETENTION_MS = 300_000
MINUTE_MS = 60_000

# Release clock: one tick per second, aligned to the epoch.
TICK_MS = 1000
# End of the report range: 2026-03-30 00:00:00 UTC.
UNTIL_MS = 1774828800000
# Last six ticks of the report range, 2026-03-29 23:59:55 to 2026-03-30 00:00:00 UTC.
REPEAT_FIRST_TICK_MS = 1774828795000
# Instant of the due-filter report: 2026-03-09 00:00:00 UTC.
DUE_AS_OF_MS = 1773014400000
# Hourly backlog grid: 2026-03-02 00:00:00 to 2026-03-30 00:00:00 UTC.
BACKLOG_FIRST_MS = 1772409600000
BACKLOG_STEP_MS = 3_600_000


def topic(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded input topic, copies included."""
    return decode_records(read_topic_records(spark, folder))


def keyed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records usable by per-key operators (copies included)."""
    return accepted_records(topic(spark, folder), keyed=True).select("seq", "key", "ts_ms", "value")


def timed_records(spark: SparkSession, folder: str, per_key: bool) -> DataFrame:
    """Usable records, one per offset, with topic-wide stream time.

    With ``per_key`` the records keep their own key and keyless records are
    refused; otherwise every record, keyless ones included, is re-keyed to
    the constant ``'1'`` as the window topologies do.
    """
    records = accepted_records(topic(spark, folder), keyed=per_key).select("seq", "key", "ts_ms", "value")
    # The span of all offsets bounds that of the usable ones and reads one column only.
    blocks = plan_blocks(read_topic_records(spark, folder), "log_offset")
    timed = with_stream_time(records, blocks=blocks, keep_block=True)
    return timed if per_key else rekey(timed)


def topic_tasks(spark: SparkSession, folder: str) -> int:
    """Number of tasks for work that copies every record of the input topic to its windows."""
    return window_tasks(read_topic_records(spark, folder).count())


def latest_time(spark: SparkSession, folder: str) -> F.Column:
    """Scalar subquery: the largest record time of the usable records, keyless ones included."""
    return accepted_records(topic(spark, folder), keyed=False).agg(F.max("ts_ms")).scalar()


# --- reference SQL ----------------------------------------------------------
# DuckDB SQL over the dataset tables (registered as views under their names),
# written from the definitions rather than from the Spark plans: stream time
# is a plain ordered window, sliding-window membership a range join. The tests
# compare each query with its SQL on the small datasets.

# One row per log offset of the input topic, decoded.
DECODED_TOPIC_CTE = """
raw AS (
    SELECT log_offset, any_value(key) AS key, any_value(value) AS value,
           any_value(record_ts) AS record_ts
    FROM topic_records GROUP BY log_offset
),
dec AS (
    SELECT log_offset AS seq,
           try(decode(key)) AS key,
           key IS NULL OR try(decode(key)) IS NOT NULL AS key_ok,
           CAST(floor(epoch_us(record_ts) / 1000) AS BIGINT) AS ts_ms,
           CASE WHEN octet_length(value) = 8 THEN CAST(
               CASE WHEN CAST('0x' || hex(value) AS UBIGINT) >= 9223372036854775808
                    THEN CAST(CAST('0x' || hex(value) AS UBIGINT) AS HUGEINT) - 18446744073709551616
                    ELSE CAST(CAST('0x' || hex(value) AS UBIGINT) AS HUGEINT) END AS BIGINT)
           END AS value,
           CAST(octet_length(value) AS INTEGER) AS value_bytes
    FROM raw
)"""

# Usable records: all keys (window topologies) or keyed ones only.
USABLE_CTE = """
acc AS (SELECT seq, key, ts_ms, value FROM dec WHERE value IS NOT NULL AND ts_ms >= 0)"""
USABLE_KEYED_CTE = """
acc AS (SELECT seq, key, ts_ms, value FROM dec
        WHERE value IS NOT NULL AND ts_ms >= 0 AND key IS NOT NULL)"""

# Stream time: largest record time among usable records up to each seq.
STREAM_TIME_CTE = """
st AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 AS stream_time_ms FROM acc)"""

# First-write-wins state: first usable keyed record of each key.
KEPT_CTE = """
kept AS (SELECT key, min(seq) AS seq, arg_min(ts_ms, seq) AS ts_ms, arg_min(value, seq) AS value
         FROM acc GROUP BY key)"""


def with_ctes(*ctes: str, body: str) -> str:
    """One DuckDB query from CTE bodies and a final SELECT."""
    return "WITH " + ",".join(ctes) + "\n" + body
