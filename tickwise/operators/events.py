"""Typed events: due-time stamping, keyed records and the JSON event format.

An event is ``(name, date_time, number)``. The service stamps an event with a
due time one minute after its creation and names it ``"T"`` plus that due time
in epoch ms; the event becomes a record keyed by name whose value is the due
time. On the event topic an event travels as the JSON object
``{"name": ..., "dateTime": <epoch ms>, "number": ...}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.codecs import be_bytes, epoch_ms, ms_to_timestamp
from tickwise.functions.json_event import EVENT_FIELDS, parse_event_payloads

DUE_DELAY_MS = 60_000


def stamp_due(events: DataFrame, delay_ms: int = DUE_DELAY_MS, created: str = "date_time") -> DataFrame:
    """Due time = creation time + delay; name = ``"T"`` + due time in ms.

    Events without a creation time are dropped.
    """
    due = epoch_ms(created) + F.lit(int(delay_ms)).cast("long")
    return (
        events.where(F.col(created).isNotNull())
        .withColumn("_due", due)
        .withColumn("name", F.concat(F.lit("T"), F.col("_due").cast("string")))
        .withColumn("date_time", ms_to_timestamp("_due"))
        .drop("_due")
    )


def to_keyed(events: DataFrame) -> DataFrame:
    """Records keyed by event name with the due time in ms as value.

    ``number`` is dropped; events without a time are rejected.
    """
    return events.where(F.col("date_time").isNotNull()).select(
        "event_id", F.col("name").alias("key"), epoch_ms("date_time").alias("value")
    )


def event_wire(events: DataFrame) -> DataFrame:
    """Keyed records in wire form: UTF-8 name bytes and 8-byte due time."""
    keyed = to_keyed(events)
    return keyed.select(
        "event_id", F.col("key").cast("binary").alias("key"), be_bytes("value").alias("value")
    )


def json_payload() -> Column:
    """Compact JSON text ``{"name":..,"dateTime":..,"number":..}``.

    Null fields are written as ``null``; non-ASCII text is kept as is.
    """
    body = F.struct(
        F.col("name").alias("name"),
        epoch_ms("date_time").alias("dateTime"),
        F.col("number").alias("number"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def json_export(events: DataFrame) -> DataFrame:
    """One JSON payload per event, keyed by ``event_id``."""
    return events.select("event_id", json_payload().alias("payload"))


def json_split(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the event topic: (accepted events, rejected payloads with reason).

    One candidate per log offset. Accepted rows are ``log_offset, name,
    date_time, number`` (a null payload or JSON ``null`` gives a null event);
    rejected rows are ``log_offset, reason, payload_bytes``.
    """
    # Copies of an offset are equal, so parsing before the de-duplicating
    # shuffle gives the same result and keeps the parse in the scan tasks.
    parsed = (
        parse_event_payloads(payloads.select("log_offset", "record_ts", "payload"))
        .withColumn("payload_bytes", F.octet_length("payload").cast("int"))
        .drop("payload")
        .dropDuplicates(["log_offset"])
    )
    good = parsed.where(F.col("reason").isNull()).select("log_offset", "record_ts", *EVENT_FIELDS)
    bad = parsed.where(F.col("reason").isNotNull()).select("log_offset", "reason", "payload_bytes")
    return good, bad


def load_until_reject(payloads: DataFrame) -> DataFrame:
    """Events up to the first payload, in log order, that is rejected.

    That payload is the last row, with its reason and no event. The offset is
    found first, so that nothing behind it is loaded.
    """
    good, bad = json_split(payloads)
    end = bad.agg(F.min("log_offset")).scalar()
    loaded = good.where(F.coalesce(F.col("log_offset") < end, F.lit(True)))
    stop = bad.where(F.col("log_offset") == end)
    return loaded.select("log_offset", *EVENT_FIELDS, F.lit(None).cast("string").alias("reason")).unionByName(
        stop.select("log_offset", "reason"), allowMissingColumns=True)


def events_to_records(events: DataFrame) -> DataFrame:
    """Parsed events with a name and a time as records: key = name, value = due ms."""
    return events.where(F.col("name").isNotNull() & F.col("date_time").isNotNull()).select(
        F.col("log_offset").alias("seq"),
        F.col("name").alias("key"),
        epoch_ms("record_ts").alias("ts_ms"),
        epoch_ms("date_time").alias("value"),
    )
