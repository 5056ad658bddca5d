"""Event payloads with text after the object, and log times outside UTC sessions.

The payloads are made up for the test.
"""

from __future__ import annotations

import pytest

from tickwise.functions.codecs import render_ms
from tickwise.functions.json_event import parse_event_payloads


def test_text_after_the_object_is_malformed(spark):
    bad = ['{"name":"a"}{"name":"b"}', '{"name":"a"}}', '{"name":"a"} x}', '{"name":"a"},{"name":"b"}']
    rows = spark.createDataFrame([(t.encode(),) for t in [*bad, ' {"name":"a"} \n']], "payload binary")
    reasons = {bytes(r.payload).decode(): r.reason for r in parse_event_payloads(rows).collect()}
    assert reasons == dict.fromkeys(bad, "malformed") | {' {"name":"a"} \n': None}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_times_are_rendered_in_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(1000,), (-1,), (1710054001999,)], "ms long")
        texts = [r.t for r in rows.select(render_ms("ms").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert texts == ["Thu Jan 01 00:00:01 UTC 1970", "Wed Dec 31 23:59:59 UTC 1969", "Sun Mar 10 07:00:01 UTC 2024"]
