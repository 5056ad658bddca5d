"""Decoding raw topic rows into typed records, and the acceptance rules.

A typed record has ``seq`` (arrival order: the log offset), ``key`` (UTF-8
text, compared byte for byte), ``ts_ms`` (record time in epoch ms) and
``value`` (the 8-byte big-endian due time). Rows that share a log offset are
replayed copies of one record.

The stateful operators refuse records they cannot use, testing in this order:
``null_value``, ``bad_length``, ``bad_time`` (record time before the epoch) and,
where records are grouped by their own key, ``null_key``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.codecs import be_long, epoch_ms, is_utf8, utf8_text

def decode_records(raw: DataFrame) -> DataFrame:
    """Typed columns of every raw row, copies included.

    Adds ``value_bytes`` (length of the value, null for a null value) and
    ``key_utf8`` (whether the key bytes are valid UTF-8). ``topic_partition``
    is kept where there is one.
    """
    return raw.select(
        *[c for c in raw.columns if c == "topic_partition"],
        F.col("log_offset").alias("seq"),
        utf8_text("key").alias("key"),
        epoch_ms("record_ts").alias("ts_ms"),
        be_long("value").alias("value"),
        F.octet_length("value").alias("value_bytes"),
        is_utf8("key").alias("key_utf8"),
    )


def one_per_offset(df: DataFrame) -> DataFrame:
    """Drop replayed copies: rows of one offset are equal in every column.

    Because copies agree everywhere, removing duplicate rows keeps exactly one
    row per offset. Grouping on the columns themselves needs no aggregate
    buffers, so Spark runs it as a hash aggregate that combines copies
    map-side (unlike ``dropDuplicates`` on one column, whose ``first()``
    buffers over text and bytes force a sort-based aggregate).
    """
    return df.distinct()


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``seq``."""
    return one_per_offset(records)


def record_scan(raw: DataFrame) -> DataFrame:
    """The topic as typed records: one row per log offset, nothing dropped."""
    return distinct_records(decode_records(raw)).select(
        "seq", "key", "ts_ms", "value", F.col("value_bytes").cast("int")
    )


def partitioned_scan(raw: DataFrame) -> DataFrame:
    """Typed records of a topic with several partitions, one per partition and offset."""
    return one_per_offset(raw.select(
        "topic_partition", "log_offset", utf8_text("key").alias("key"),
        epoch_ms("record_ts").alias("ts_ms"), be_long("value").alias("value")))


def reject_reason(keyed: bool = True) -> Column:
    """First reason a decoded record is unusable, or null when it is usable.

    ``keyed`` adds the null-key test for operators that group by the record's
    own key; window operators that re-key every record do not need it.
    """
    reason = (
        F.when(F.col("value_bytes").isNull(), F.lit("null_value"))
        .when(F.col("value_bytes") != 8, F.lit("bad_length"))
        .when(F.col("ts_ms") < 0, F.lit("bad_time"))
    )
    if keyed:
        reason = reason.when(F.col("key").isNull(), F.lit("null_key"))
    return reason


def accepted_records(records: DataFrame, keyed: bool = True) -> DataFrame:
    """Records every stateful operator can use (see :func:`reject_reason`)."""
    cond = F.col("value").isNotNull() & (F.col("ts_ms") >= 0)
    if keyed:
        cond = cond & F.col("key").isNotNull()
    return records.where(cond)


def rejected_records(raw: DataFrame) -> DataFrame:
    """Quarantine report: one row per unusable record with its first reason."""
    return (
        decode_records(raw)
        .select("seq", reject_reason(True).alias("reason"), F.col("value_bytes").cast("int"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def rekey(records: DataFrame, key: Column | None = None) -> DataFrame:
    """Replace every key, by default with the constant ``'1'``."""
    return records.withColumn("key", F.lit("1") if key is None else key)


def wire_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bulk load of a raw topic dump: (accepted records, quarantined raw rows).

    A row is quarantined when its value is null or not 8 bytes, its key is not
    valid UTF-8, or its record time is before the epoch. Every distinct offset
    lands in exactly one of the two outputs.
    """
    decoded = raw.select(
        "*",
        F.col("log_offset").alias("seq"),
        epoch_ms("record_ts").alias("ts_ms"),
        F.octet_length("value").alias("value_bytes"),
        is_utf8("key").alias("key_utf8"),
    ).distinct()
    reason = (
        F.when(F.col("value_bytes").isNull(), F.lit("null_value"))
        .when(F.col("value_bytes") != 8, F.lit("bad_length"))
        .when(F.col("key").isNotNull() & ~F.col("key_utf8"), F.lit("bad_key"))
        .when(F.col("ts_ms") < 0, F.lit("bad_time"))
    )
    tagged = decoded.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(
        "seq", utf8_text("key").alias("key"), "ts_ms", be_long("value").alias("value")
    )
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "log_offset", "key", "value", "record_ts", "headers", "reason"
    )
    return good, bad


RETRY_CONTENT = ["key", "value", "record_ts", "headers"]


def producer_retries(raw: DataFrame) -> DataFrame:
    """Records that repeat an earlier record's key, value, time and headers.

    A producer that retries a send writes the same record again at a later
    offset; first-write-wins then ignores it, and counts see it twice. One row
    per repeat: ``seq``, the decoded ``key``, ``ts_ms`` and ``value``,
    ``first_seq`` (offset of the earliest identical record) and ``attempts``
    (identical records in all). The earliest offset of each content comes
    from an aggregate joined back with null-safe equality, which adaptive
    execution can split when one content repeats very often.
    """
    distinct = one_per_offset(raw.select("log_offset", *RETRY_CONTENT))
    firsts = distinct.groupBy(*RETRY_CONTENT).agg(
        F.min("log_offset").alias("first_seq"), F.count(F.lit(1)).alias("attempts")
    )
    f = firsts.alias("f")
    d = distinct.alias("d")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"f.{c}")) for c in RETRY_CONTENT]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    return (
        d.join(f, cond)
        .where(F.col("d.log_offset") > F.col("f.first_seq"))
        .select(
            F.col("d.log_offset").alias("seq"),
            utf8_text(F.col("d.key")).alias("key"),
            epoch_ms(F.col("d.record_ts")).alias("ts_ms"),
            be_long(F.col("d.value")).alias("value"),
            "first_seq",
            "attempts",
        )
    )


def topic_quarantine(decoded: DataFrame, keyed: bool) -> DataFrame:
    """Records a job cannot use, one per partition and offset, with the first reason."""
    partition = [c for c in decoded.columns if c == "topic_partition"]
    return (
        decoded.select(*partition, "seq", reject_reason(keyed).alias("reason"), F.col("value_bytes").cast("int"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def latest_per_key(records: DataFrame) -> DataFrame:
    """Raw records of a topic that compaction keeps: the last one of each key, unless its value is null.

    Records without a key aren't kept. Only keys and offsets are grouped; whole
    records are picked by their offset afterwards.
    """
    last = records.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("log_offset").alias("log_offset"))
    return one_per_offset(records.join(last.select("log_offset"), "log_offset", "left_semi")).where(F.col("value").isNotNull())
