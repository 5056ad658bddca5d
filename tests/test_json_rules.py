"""JSON event rules against a model built on Python's json module.

Payloads are generated: field types vary, fields go missing or get added,
white space changes, and some payloads are cut short or carry bytes that are
not UTF-8. All of it is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.functions.json_event import parse_event_payloads

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$")
INT_TEXT = re.compile(r"^[+-]?\d{1,19}$")
LIMIT_MS = 9223372036854775


def model(payload: bytes | None):
    """(reason, name, epoch ms, number) by the event format's rules."""
    if payload is None:
        return (None, None, None, None)
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return ("encoding", None, None, None)
    if text.strip(" \t\r\n") == "null":
        return (None, None, None, None)
    try:
        obj = json.loads(text)
    except ValueError:
        return ("malformed", None, None, None)
    if not isinstance(obj, dict):
        return ("malformed", None, None, None)
    if set(obj) - {"name", "dateTime", "number"}:
        return ("unknown_field", None, None, None)
    bad = ("bad_type", None, None, None)
    name = obj.get("name")
    if name is not None and not isinstance(name, str):
        return bad
    when = obj.get("dateTime")
    if when is None:
        ms = None
    elif isinstance(when, bool) or isinstance(when, float):
        return bad
    elif isinstance(when, int):
        if abs(when) > LIMIT_MS:
            return bad
        ms = when
    elif isinstance(when, str) and ISO.match(when):
        parsed = dt.datetime.fromisoformat(when.replace("Z", "+00:00"))
        ms = int(parsed.timestamp() * 1000)
    else:
        return bad
    number = obj.get("number")
    if number is None:
        n = 0
    elif isinstance(number, bool):
        return bad
    elif isinstance(number, int):
        n = number
    elif isinstance(number, float):
        if not math.isfinite(number):
            return bad
        n = int(number)
    elif isinstance(number, str) and INT_TEXT.match(number):
        n = int(number)
    else:
        return bad
    if not -(2**31) <= n < 2**31:
        return bad
    return (None, name, ms, n)


names = st.one_of(st.none(), st.text(max_size=12), st.integers(-5, 5), st.booleans())
times = st.one_of(
    st.none(),
    st.integers(-(2**40), 2**41),
    st.integers(-(2**63), 2**63 - 1),
    st.floats(-1e12, 1e12, allow_nan=False),
    st.sampled_from(["2026-03-20T10:00:00.000+00:00", "2026-03-05T23:59:59Z", "2026-03-05T10:00:00+05:30",
                     "2026-03-20", "yesterday", ""]),
)
numbers = st.one_of(
    st.none(),
    st.integers(-(2**33), 2**33),
    st.floats(-3e9, 3e9, allow_nan=False),
    st.sampled_from(["7", "-12", "+3", "x", "7.5", " 7", "99999999999"]),
    st.booleans(),
)
objects = st.fixed_dictionaries(
    {},
    optional={"name": names, "dateTime": times, "number": numbers, "source": st.text(max_size=4)},
)


@st.composite
def payloads(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "null", "array", "cut", "bad_bytes", "none"]))
    if kind == "none":
        return None
    if kind == "null":
        return draw(st.sampled_from([" ", "", "\n"])).encode() + b"null" + b"  "
    if kind == "array":
        return b"[1, 2]"
    obj = draw(objects)
    spaced = draw(st.booleans())
    text = json.dumps(obj, separators=(", ", ": ") if spaced else (",", ":"), ensure_ascii=draw(st.booleans()))
    data = (" " if spaced else "").encode() + text.encode("utf-8")
    if kind == "cut" and len(data) > 1:
        return data[: draw(st.integers(0, len(data) - 1))]
    if kind == "bad_bytes":
        return data[:-1] + b"\xff" + data[-1:]
    return data


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(payloads(), min_size=20, max_size=60))
def test_rules_match_model(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "log_offset long, payload binary")
    parsed = parse_event_payloads(df).select(
        "log_offset", "reason", "name", F.unix_millis("date_time").alias("ms"), "number"
    )
    got = {r["log_offset"]: (r["reason"], r["name"], r["ms"], r["number"]) for r in parsed.collect()}
    for i, payload in enumerate(batch):
        expected = model(payload)
        assert got[i] == expected, (payload, got[i], expected)
