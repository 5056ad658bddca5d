"""Golden cases: window edges and ties, late records, release ticks, codecs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from records import T0, records, shifted, timed
from tickwise.functions.codecs import be_bytes, be_long, render_ms
from tickwise.functions.json_event import parse_event_payloads
from tickwise.operators import events as E
from tickwise.operators import release as R
from tickwise.operators import windows as W
from tickwise.operators.ordered import with_running_sum

# Window edges and ties: two keys, equal times, a gap.
EDGES = [(0, "a", 0, 50), (1, "b", 4, 20), (2, "a", 8, 40), (3, "b", 9, 10), (4, "a", 9, 70), (5, "a", 25, 30)]
# Late and out-of-order records under one key.
LATE = [(0, "1", 9, 100), (1, "1", 8, 200), (2, "1", 28, 300), (3, "1", 26, 400), (4, "1", 27, 500)]


def windows_of(df):
    rows = df.select(W.START, W.END, "value").collect()
    return sorted(shifted([tuple(r) for r in rows], (0, 1)))


def test_tumbling_edges(spark):
    got = windows_of(W.tumbling_first(timed(spark, EDGES)))
    assert got == [(0, 9, 50), (9, 18, 10), (18, 27, 30)]


def test_hopping_edges(spark):
    got = windows_of(W.hopping_first(timed(spark, EDGES)))
    expected = (
        [(s, s + 9, 50) for s in range(-8, 1)]
        + [(s, s + 9, 20) for s in range(1, 5)]
        + [(s, s + 9, 40) for s in range(5, 9)]
        + [(9, 18, 10)]
        + [(s, s + 9, 30) for s in range(17, 26)]
    )
    assert got == sorted(expected)


SLIDING_EDGES = {
    (-9, 0): (50, 1, [(0, 1)]),
    (-5, 4): (50, 2, [(1, 2)]),
    (-1, 8): (50, 3, [(2, 3)]),
    (0, 9): (50, 5, [(3, 4), (4, 5)]),
    (1, 10): (20, 4, [(1, 1), (2, 2), (3, 3), (4, 4)]),
    (5, 14): (40, 3, [(2, 1), (3, 2), (4, 3)]),
    (9, 18): (10, 2, [(3, 1), (4, 2)]),
    (16, 25): (30, 1, [(5, 1)]),
}


def test_sliding_edges(spark):
    records_ = timed(spark, EDGES)
    first = windows_of(W.sliding_first(records_))
    count = windows_of(W.sliding_count(records_))
    assert first == sorted((s, e, v[0]) for (s, e), v in SLIDING_EDGES.items())
    assert count == sorted((s, e, v[1]) for (s, e), v in SLIDING_EDGES.items())


def test_sliding_changelog_and_running_total(spark):
    changes = W.sliding_changelog(timed(spark, EDGES), how="count")
    rows = shifted([tuple(r) for r in changes.select("seq", W.START, "value").collect()], (1,))
    expected = sorted((u, s, c) for (s, _), v in SLIDING_EDGES.items() for u, c in v[2])
    assert sorted(rows) == expected
    total = with_running_sum(changes, "value", ["seq", W.START])
    last = total.orderBy(F.col("seq").desc(), F.col(W.START).desc()).first()["running_total"]
    assert (len(rows), last) == (15, 35)


def test_late_records(spark):
    records_ = timed(spark, LATE)
    assert windows_of(W.tumbling_first(records_)) == [(0, 9, 200), (9, 18, 100), (27, 36, 300)]
    hopping = windows_of(W.hopping_first(records_))
    assert hopping == sorted([(s, s + 9, 100) for s in range(1, 10)] + [(s, s + 9, 300) for s in range(20, 29)])
    counts = windows_of(W.sliding_count(records_))
    assert counts == [(0, 9, 2), (9, 18, 1), (19, 28, 3), (27, 36, 2), (28, 37, 1)]


def test_grace_flags(spark):
    flagged = W.late_records(timed(spark, LATE), 9, 1)
    late = {r["seq"] for r in flagged.where("late").collect()}
    assert late == {3}


RELEASE = [(0, "a", 100, 2000), (1, "b", 200, 2001), (2, "a", 300, 500), (3, "c", 1500, 0), (4, "d", 1600, 9000)]


def kept(spark):
    rows = [(s, k, t, v + T0) for s, k, t, v in RELEASE]
    return R.first_per_key(records(spark, rows))


def test_first_write_wins(spark):
    state = {r["key"]: r["value"] - T0 for r in kept(spark).collect()}
    assert state == {"a": 2000, "b": 2001, "c": 0, "d": 9000}


def test_release_modes(spark):
    k = kept(spark)
    once = sorted((r["key"], r["tick_ms"] - T0) for r in R.release_once(k, T0 + 4000).collect())
    assert once == [("a", 2000), ("b", 3000), ("c", 2000)]
    repeat = R.release_repeat(k, T0, T0 + 4000).collect()
    assert len(repeat) == 8
    audit = R.release_audit(k, T0, T0 + 4000).groupBy("decision").count().collect()
    assert {r["decision"]: r["count"] for r in audit} == {"accepted": 8, "skipped": 6}


def test_release_backlog_matches_audit(spark):
    k = kept(spark)
    ticks = spark.range(T0, T0 + 4001, 1000).select(F.col("id").alias("tick_ms"))
    backlog = {r["tick_ms"] - T0: (r["stored"], r["due"], r["waiting"])
               for r in R.release_backlog(k, ticks, T0, T0 + 4000, 1000).collect()}
    assert backlog == {0: (0, 0, 0), 1000: (2, 0, 2), 2000: (4, 2, 2), 3000: (4, 3, 1), 4000: (4, 3, 1)}


def test_demo_event(spark):
    created = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(1, "x", created, 0)], "event_id long, name string, date_time timestamp, number int")
    stamped = E.stamp_due(events)
    row = stamped.select("name", F.unix_millis("date_time").alias("ms"), "number").first()
    assert tuple(row) == ("T1704067260000", 1704067260000, 0)
    keyed = E.to_keyed(stamped).first()
    assert (keyed["key"], keyed["value"]) == ("T1704067260000", 1704067260000)
    text = spark.range(1).select(render_ms(F.lit(1704067260000)).alias("t")).first()["t"]
    assert text == "Mon Jan 01 00:01:00 UTC 2024"


WIRE = [
    (0, "0000000000000000"),
    (-1, "FFFFFFFFFFFFFFFF"),
    (1704067260000, "0000018CC252DE60"),
    (9223372036854775807, "7FFFFFFFFFFFFFFF"),
    (-9223372036854775808, "8000000000000000"),
]


def test_wire_values(spark):
    df = spark.createDataFrame(WIRE, "v long, hex string")
    rows = df.select("v", "hex", F.hex(be_bytes("v")).alias("enc"), be_long(F.unhex("hex")).alias("dec")).collect()
    for r in rows:
        assert r["enc"] == r["hex"] and r["dec"] == r["v"]
    short = spark.range(1).select(be_long(F.unhex(F.lit("0001"))).alias("x")).first()["x"]
    assert short is None


# Payloads below are made up for the test: valid events, nulls and broken text.
PAYLOADS = [
    (1, b'{"name":"T1704067260000","dateTime":1704067260000,"number":0}', None, ("T1704067260000", 1704067260000, 0)),
    (2, b'{"name":null,"dateTime":null,"number":0}', None, (None, None, 0)),
    (3, b'{"name":"a"}', None, ("a", None, 0)),
    (4, b'{"name":"a","x":1}', "unknown_field", None),
    (5, b'{"number":"x"}', "bad_type", None),
    (6, b'{"name":', "malformed", None),
    (7, b"", "malformed", None),
    (8, None, None, (None, None, None)),
    (9, b" null ", None, (None, None, None)),
    (10, b'{"name":"a","number":2.7}', None, ("a", None, 2)),
    (11, b'{"name":"a","number":-2.7}', None, ("a", None, -2)),
    (12, b'{"name":"a","number":"7"}', None, ("a", None, 7)),
    (13, b'{"name":"a","number":4294967296}', "bad_type", None),
    (14, b'{"name":"a","dateTime":"2026-03-20T10:00:00.000+00:00"}', None, ("a", 1774000800000, 0)),
    (15, b'{"name":"a","dateTime":1.5}', "bad_type", None),
    (16, b'{"name":"\xff\xfe"}', "encoding", None),
    (17, b"[1]", "malformed", None),
    (18, b'{"name":1}', "bad_type", None),
    (19, b'  {"number":3, "name":" padded "}  ', None, (" padded ", None, 3)),
]


def test_json_payload_rules(spark):
    df = spark.createDataFrame([(i, p) for i, p, _, _ in PAYLOADS], "log_offset long, payload binary")
    parsed = parse_event_payloads(df).select(
        "log_offset", "reason", "name", F.unix_millis("date_time").alias("ms"), "number"
    )
    got = {r["log_offset"]: r for r in parsed.collect()}
    for i, _, reason, fields in PAYLOADS:
        row = got[i]
        assert row["reason"] == reason, (i, row)
        if fields is not None:
            assert (row["name"], row["ms"], row["number"]) == fields, (i, row)


def test_json_export_reads_back(spark):
    created = dt.datetime(2024, 1, 1, 0, 1, tzinfo=dt.timezone.utc)
    # Made-up events: plain, null fields, quotes, non-Latin text and padding.
    events = spark.createDataFrame(
        [(1, "T1704067260000", created, 0), (2, None, None, -5), (3, 'q"u\\o\te', created, 7),
         (4, "задача ", created, 2147483647)],
        "event_id long, name string, date_time timestamp, number int",
    )
    exported = E.json_export(events)
    first = exported.where("event_id = 1").first()["payload"]
    assert first == '{"name":"T1704067260000","dateTime":1704067260000,"number":0}'
    back = parse_event_payloads(
        exported.select(F.col("event_id").alias("log_offset"), F.encode("payload", "UTF-8").alias("payload"))
    )
    assert back.where(F.col("reason").isNotNull()).count() == 0
    pairs = back.select("log_offset", "name", "date_time", "number").exceptAll(
        events.withColumnRenamed("event_id", "log_offset")
    )
    assert pairs.count() == 0
