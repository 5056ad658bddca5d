"""Checksums in arrival order and counts over long windows, against plain loops."""

from __future__ import annotations

import random

from tickwise.operators.checksums import key_checksums
from tickwise.operators.windows import trailing_counts


def test_checksums_do_not_depend_on_batches_or_blocks(spark):
    rng = random.Random(5)
    offsets = rng.sample(range(100_000), 400)  # several blocks of arrival
    rows = [(o, rng.choice("aaaab ß"), rng.choice([0, -1, 7, 2**63 - 1, -(2**63), rng.getrandbits(62)])) for o in offsets]
    want = {}
    for _, key, value in sorted(rows):
        n, c = want.get(key, (0, 0))
        want[key] = n + 1, (31 * c + value + 2**63) % 2**64 - 2**63 if n else value
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 3)
    try:
        records = spark.createDataFrame(rows + rows[:50], "seq long, key string, value long")
        got = {r["key"]: (r["records"], r["checksum"]) for r in key_checksums(records.repartition(5)).collect()}
        assert key_checksums(records.limit(0)).count() == 0
    finally:
        spark.conf.set(setting, before)
    assert got == want


def test_trailing_counts(spark):
    rng = random.Random(6)
    times = [rng.randrange(2_000_000) for _ in range(500)] + [5, 5, 300_005, 300_006]
    got = {r["ts_ms"]: r["records"] for r in trailing_counts(spark.createDataFrame([(t,) for t in times], "ts_ms long"), 300_000).collect()}
    assert got == {t: sum(t - 300_000 <= other <= t for other in times) for t in times}
