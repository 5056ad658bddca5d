"""Event queries: due stamping, keyed records, JSON load and export, replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.codecs import be_long, epoch_ms, render_ms, utf8_text
from tickwise.operators import events as E
from tickwise.operators import release as R
from tickwise.operators.records import one_per_offset
from tickwise.plans.common import TICK_MS, UNTIL_MS
from tickwise.sources.sinks import new_run_folder, write_table
from tickwise.sources.topics import read_event_models, read_event_payloads, read_sink_records


def stamp_due(spark: SparkSession, folder: str) -> DataFrame:
    """Events due one minute after creation, named after their due time."""
    return E.stamp_due(read_event_models(spark, folder)).select("event_id", "name", "date_time", "number")


def to_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return E.to_keyed(read_event_models(spark, folder))


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    return E.json_export(read_event_models(spark, folder))


def json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = E.json_split(read_event_payloads(spark, folder))
    return good.select("log_offset", "name", "date_time", "number")


def json_rejects(spark: SparkSession, folder: str) -> DataFrame:
    _, bad = E.json_split(read_event_payloads(spark, folder))
    return bad


def json_strict_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load JSON events in log order and stop at the first payload that is rejected.

    Returns the written table; if a payload was rejected, its row says why.
    """
    out = f"{new_run_folder(spark, 'json_strict_load')}/events"
    write_table(E.load_until_reject(read_event_payloads(spark, folder)), out)
    return spark.read.parquet(out)


def json_to_records(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = E.json_split(read_event_payloads(spark, folder))
    return E.events_to_records(good)


def json_release_once(spark: SparkSession, folder: str, until: int = UNTIL_MS) -> DataFrame:
    """Release parsed JSON events once when due, first arrival per name wins."""
    records = json_to_records(spark, folder)
    kept = R.first_per_key(records)
    return R.release_once(kept, until, TICK_MS).select("key", "value", "tick_ms")


def result_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The whole output topic from its start, with readable due and tick times."""
    sink = one_per_offset(read_sink_records(spark, folder))
    decoded = sink.select(
        F.col("log_offset").alias("seq"),
        utf8_text("key").alias("key"),
        be_long("value").alias("value"),
        epoch_ms("record_ts").alias("tick_ms"),
    )
    return decoded.select(
        "seq", "key", "value", "tick_ms",
        render_ms("value").alias("value_text"),
        render_ms("tick_ms").alias("tick_text"),
    )


def sink_release_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per released key: how often, when first and last, with which due times."""
    replay = result_replay(spark, folder).where(F.col("value").isNotNull())
    # Distinct due times are counted in two aggregates (key and value, then
    # key) so that a hot key is combined map-side and never sits in one task.
    per_value = replay.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("tick_ms").alias("_first"), F.max("tick_ms").alias("_last")
    )
    return per_value.groupBy("key").agg(
        F.sum("_n").cast("long").alias("releases"),
        F.min("_first").alias("first_tick_ms"),
        F.max("_last").alias("last_tick_ms"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------
_MS = "CAST(floor(epoch_us({c}) / 1000) AS BIGINT)"
_BE_LONG = """CASE WHEN octet_length({c}) = 8 THEN CAST(
    CASE WHEN CAST('0x' || hex({c}) AS UBIGINT) >= 9223372036854775808
         THEN CAST(CAST('0x' || hex({c}) AS UBIGINT) AS HUGEINT) - 18446744073709551616
         ELSE CAST(CAST('0x' || hex({c}) AS UBIGINT) AS HUGEINT) END AS BIGINT) END"""
_RENDER = """CASE WHEN {c} BETWEEN -62135596800000 AND 253402300799999
    THEN strftime(make_timestamp({c} * 1000), '%a %b %d %H:%M:%S UTC %Y') END"""

STAMP_DUE_SQL = f"""
SELECT event_id, 'T' || CAST(due AS VARCHAR) AS name, make_timestamp(due * 1000) AS date_time, number
FROM (SELECT event_id, number, {_MS.format(c='date_time')} + 60000 AS due
      FROM event_models WHERE date_time IS NOT NULL)"""

TO_KEYED_SQL = f"""
SELECT event_id, name AS key, {_MS.format(c='date_time')} AS value
FROM event_models WHERE date_time IS NOT NULL"""

# Parsed event payloads: reason (null when accepted) and typed fields.
_PARSED_PAYLOADS = f"""
WITH p AS (SELECT log_offset, any_value(payload) AS payload, any_value(record_ts) AS record_ts
           FROM event_payloads GROUP BY log_offset),
t AS (SELECT *, try(decode(payload)) AS txt FROM p),
v AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt END AS jtxt FROM t),
o AS (SELECT *, CASE WHEN json_type(jtxt) = 'OBJECT' THEN jtxt END AS otxt FROM v),
j AS (SELECT *,
        payload IS NULL OR (txt IS NOT NULL AND trim(txt, chr(32) || chr(9) || chr(13) || chr(10)) = 'null') AS null_event,
        otxt IS NOT NULL AS is_object,
        json_type(otxt, '$.name') AS name_t,
        json_type(otxt, '$.dateTime') AS dt_t,
        json_type(otxt, '$.number') AS n_t
      FROM o),
k AS (SELECT *,
        len(list_filter(json_keys(otxt), lambda x: x NOT IN ('name', 'dateTime', 'number'))) > 0 AS unknown,
        CASE WHEN dt_t IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(otxt, '$.dateTime') AS HUGEINT) END AS dt_ms,
        CASE WHEN dt_t = 'VARCHAR'
                  AND regexp_matches(json_extract_string(otxt, '$.dateTime'),
                      '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}:\\d{{2}})$')
             THEN try_cast(json_extract_string(otxt, '$.dateTime') AS TIMESTAMPTZ) END AS dt_iso,
        CASE WHEN n_t IS NULL OR n_t = 'NULL' THEN 0
             WHEN n_t IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(otxt, '$.number') AS HUGEINT)
             WHEN n_t = 'DOUBLE' THEN try_cast(trunc(CAST(json_extract(otxt, '$.number') AS DOUBLE)) AS HUGEINT)
             WHEN n_t = 'VARCHAR' AND regexp_matches(json_extract_string(otxt, '$.number'), '^[+-]?[0-9]{{1,19}}$')
             THEN try_cast(json_extract_string(otxt, '$.number') AS HUGEINT) END AS n_val
      FROM j),
parsed AS (SELECT log_offset, record_ts, payload,
        CASE WHEN null_event THEN NULL
             WHEN txt IS NULL THEN 'encoding'
             WHEN NOT is_object THEN 'malformed'
             WHEN unknown THEN 'unknown_field'
             WHEN NOT (
                 (name_t IS NULL OR name_t IN ('NULL', 'VARCHAR'))
                 AND (dt_t IS NULL OR dt_t = 'NULL'
                      OR (dt_ms IS NOT NULL AND dt_ms BETWEEN -9223372036854775 AND 9223372036854775)
                      OR dt_iso IS NOT NULL)
                 AND coalesce(n_val BETWEEN -2147483648 AND 2147483647, false))
             THEN 'bad_type' END AS reason,
        null_event,
        CASE WHEN NOT null_event THEN json_extract_string(otxt, '$.name') END AS name,
        CASE WHEN NOT null_event THEN coalesce(make_timestamp(CAST(dt_ms AS BIGINT) * 1000),
                                               CAST(dt_iso AS TIMESTAMP)) END AS date_time,
        CASE WHEN NOT null_event THEN TRY_CAST(n_val AS INTEGER) END AS number
      FROM k)"""

JSON_INGEST_SQL = _PARSED_PAYLOADS + """
SELECT log_offset, name, date_time, number FROM parsed WHERE reason IS NULL"""

JSON_REJECTS_SQL = _PARSED_PAYLOADS + """
SELECT log_offset, reason, CAST(octet_length(payload) AS INTEGER) AS payload_bytes
FROM parsed WHERE reason IS NOT NULL"""

JSON_STRICT_LOAD_JOB_SQL = _PARSED_PAYLOADS + """,
stop AS (SELECT min(log_offset) AS last FROM parsed WHERE reason IS NOT NULL)
SELECT log_offset, CASE WHEN reason IS NULL THEN name END AS name,
       CASE WHEN reason IS NULL THEN date_time END AS date_time,
       CASE WHEN reason IS NULL THEN number END AS number, reason
FROM parsed, stop WHERE last IS NULL OR log_offset <= last"""

JSON_TO_RECORDS_SQL = _PARSED_PAYLOADS + f"""
SELECT log_offset AS seq, name AS key, {_MS.format(c='record_ts')} AS ts_ms,
       {_MS.format(c='date_time')} AS value
FROM parsed WHERE reason IS NULL AND name IS NOT NULL AND date_time IS NOT NULL"""

JSON_RELEASE_ONCE_SQL = f"""
SELECT key, value, ((greatest(ts_ms, value) + 999) // 1000) * 1000 AS tick_ms FROM (
    SELECT key, arg_min(ts_ms, seq) AS ts_ms, arg_min(value, seq) AS value
    FROM ({JSON_TO_RECORDS_SQL}) GROUP BY key)
WHERE greatest(ts_ms, value) <= 1774828800000"""

RESULT_REPLAY_SQL = f"""
SELECT seq, key, value, tick_ms, {_RENDER.format(c='value')} AS value_text,
       {_RENDER.format(c='tick_ms')} AS tick_text
FROM (SELECT log_offset AS seq, decode(any_value(key)) AS key,
             {_BE_LONG.format(c='any_value(value)')} AS value,
             {_MS.format(c='any_value(record_ts)')} AS tick_ms
      FROM sink_records GROUP BY log_offset)"""

SINK_RELEASE_HISTORY_SQL = f"""
SELECT key, count(*) AS releases, min(tick_ms) AS first_tick_ms, max(tick_ms) AS last_tick_ms,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM ({RESULT_REPLAY_SQL}) WHERE value IS NOT NULL GROUP BY key"""
