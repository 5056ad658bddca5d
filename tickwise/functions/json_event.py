"""Validation and decoding of JSON event payloads as Spark expressions.

A payload must be UTF-8 text holding one JSON object (white space around it
allowed) with no fields besides ``name``, ``dateTime`` and ``number``:

* ``name``: a string or null;
* ``dateTime``: integer epoch ms, an ISO-8601 date-time with an offset, or null;
* ``number``: an integer within 32 bits, a fraction (truncated toward zero),
  an integer written as text, null or missing (read as 0).

A null payload or the JSON literal ``null`` is a null event. Anything else is
rejected with the first reason that holds: ``encoding``, ``malformed``,
``unknown_field``, ``bad_type``. Parsing uses Spark's VARIANT type, so it runs
in the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.codecs import TIMESTAMP_LIMIT_MS, is_utf8, ms_to_timestamp

EVENT_FIELDS = ["name", "date_time", "number"]
# Field names of the JSON event object, in the order they are written.
JSON_FIELDS = ["name", "dateTime", "number"]

_JSON_SPACE = " \t\r\n"
_INTEGRAL = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_FRACTIONAL = "^(DECIMAL.*|DOUBLE|FLOAT)$"
# ISO-8601 date-time with seconds optional, fraction optional and a zone offset.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"
_INT_TEXT = r"^[+-]?\d{1,19}$"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _sure(cond: Column) -> Column:
    # A test that cannot be decided counts as failed.
    return F.coalesce(cond, F.lit(False))


def _field_type(v: Column, field: str) -> Column:
    # Null when the field is missing, VOID when it is JSON null.
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def parse_event_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``name``, ``date_time``, ``number`` and ``reason`` for a binary payload.

    ``reason`` is null for accepted payloads; fields are null for rejected ones
    and for null events. The payload is parsed once into a VARIANT column and
    the checks read that column, so long payloads are not parsed repeatedly.
    """
    raw = F.col(payload)
    # The VARIANT parser ignores whatever follows the first value. Inside an array
    # with a closing mark of its own, text after the value is an error or moves the mark.
    mark = F.md5(raw)
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get("_list", "$[1]", "string") == mark
    parsed = (df.withColumn("_text", raw.cast("string")).withColumn("_list", listed)
              .withColumn("_v", F.when(alone, F.try_variant_get("_list", "$[0]", "variant"))))
    v = F.col("_v")
    typed = parsed.select(
        "*",
        _field_type(v, "name").alias("_name_t"),
        _field_type(v, "dateTime").alias("_dt_t"),
        _field_type(v, "number").alias("_n_t"),
        F.try_variant_get(v, "$.dateTime", "bigint").alias("_dt_long"),
        F.try_variant_get(v, "$.dateTime", "string").alias("_dt_text"),
        F.try_variant_get(v, "$.number", "bigint").alias("_n_num"),
        F.try_variant_get(v, "$.number", "string").alias("_n_text"),
    )
    text, trimmed = F.col("_text"), F.btrim(F.col("_text"), F.lit(_JSON_SPACE))
    is_null_event = raw.isNull() | (trimmed == "null")
    is_object = v.isNotNull() & trimmed.startswith("{")
    unknown = F.size(
        F.array_except(F.json_object_keys(text), F.array(*[F.lit(f) for f in JSON_FIELDS]))
    ) > 0

    name_t = F.col("_name_t")
    name_ok = name_t.isNull() | name_t.isin("VOID", "STRING")

    dt_t, dt_long, dt_text = F.col("_dt_t"), F.col("_dt_long"), F.col("_dt_text")
    dt_iso = F.when(dt_text.rlike(_ISO_INSTANT), F.try_to_timestamp(dt_text))
    dt_ok = (
        dt_t.isNull()
        | (dt_t == "VOID")
        | (dt_t.rlike(_INTEGRAL) & dt_long.between(-TIMESTAMP_LIMIT_MS, TIMESTAMP_LIMIT_MS))
        | ((dt_t == "STRING") & dt_iso.isNotNull())
    )
    date_time = F.when(dt_t.rlike(_INTEGRAL), ms_to_timestamp(dt_long)).when(dt_t == "STRING", dt_iso)

    n_t, n_text = F.col("_n_t"), F.col("_n_text")
    n_long = (
        F.when(n_t.isNull() | (n_t == "VOID"), F.lit(0).cast("long"))
        .when(n_t.rlike(_INTEGRAL) | n_t.rlike(_FRACTIONAL), F.col("_n_num"))
        .when((n_t == "STRING") & n_text.rlike(_INT_TEXT), n_text.try_cast("bigint"))
    )
    n_ok = n_long.between(_INT_MIN, _INT_MAX)

    reason = (
        F.when(is_null_event, F.lit(None).cast("string"))
        .when(~is_utf8(raw), F.lit("encoding"))
        .when(~_sure(is_object), F.lit("malformed"))
        .when(_sure(unknown), F.lit("unknown_field"))
        .when(~(_sure(name_ok) & _sure(dt_ok) & _sure(n_ok)), F.lit("bad_type"))
    )
    checked = typed.withColumn("reason", reason)
    accepted = F.col("reason").isNull() & ~is_null_event
    helpers = ["_text", "_list", "_v", "_name_t", "_dt_t", "_n_t", "_dt_long", "_dt_text", "_n_num", "_n_text"]
    return checked.select(
        "*",
        F.when(accepted, F.try_variant_get(v, "$.name", "string")).alias("name"),
        F.when(accepted, date_time).alias("date_time"),
        F.when(accepted, n_long.cast("int")).alias("number"),
    ).drop(*helpers)
