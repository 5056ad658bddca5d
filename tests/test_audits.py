"""Audit operators and global positions on small hand-made rows."""

from __future__ import annotations

from tickwise.operators.events import load_until_reject
from tickwise.operators.ordered import MAX_BLOCKS, MIN_WIDTH, blocks_for_span, with_position
from tickwise.operators.release import missing_ticks, reconcile
from tickwise.sources.sinks import new_run_folder

DAY = 86_400_000


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_missing_ticks_within_and_across_days(spark):
    ticks = spark.createDataFrame([(t,) for t in (-2000, 0, 0, 1000, 4000, DAY - 1000, DAY, 3 * DAY)], "tick_ms long")
    assert rows(missing_ticks(ticks)) == [
        (-1000, -1000, 1), (2000, 3000, 2), (5000, DAY - 2000, 86_394), (DAY + 1000, 3 * DAY - 1000, 172_799)]
    assert rows(missing_ticks(ticks.limit(0))) == []


def test_release_with_another_due_time_is_missing_and_unexpected(spark):
    schema = "key string, value long, tick_ms long"
    expected = spark.createDataFrame([("a", 1, 1000), ("b", 2, 2000)], schema)
    actual = spark.createDataFrame([("a", 1, 3000), ("a", 1, 2000), ("b", 3, 4000)], schema)
    assert {tuple(r) for r in reconcile(expected, actual).collect()} == {
        ("a", 1, 1000, 2000, 2, "released"), ("b", 2, 2000, None, 0, "missing"), ("b", 3, None, 4000, 1, "unexpected")}


def test_positions_have_no_gaps_over_several_ranges(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 AS t").repartition(5)
    placed = with_position(df, ["t", "id"], new_run_folder(spark, "positions"))
    assert rows(placed) == [(i + 1, n, t) for i, (t, n) in enumerate(sorted((n % 3, n) for n in range(1000)))]
    assert rows(with_position(df.limit(0), ["t", "id"], new_run_folder(spark, "positions"))) == []


def test_strict_load_without_rejects_loads_everything(spark):
    # Payloads made up for the test.
    payloads = spark.sql("""SELECT id AS log_offset, timestamp_millis(0) AS record_ts,
        cast(if(id = 7, '{"name"', '{"name":"n","number":1}') AS binary) AS payload FROM range(10)""")
    loaded = load_until_reject(payloads).select("log_offset", "name", "reason")
    assert rows(loaded.where("log_offset < 7")) == [(i, "n", None) for i in range(7)]
    assert rows(loaded.where("log_offset >= 7")) == [(7, None, "malformed")]
    assert load_until_reject(payloads.where("log_offset > 7")).count() == 2


def test_block_width_follows_the_span_alone():
    assert blocks_for_span(5, 100).width == MIN_WIDTH
    assert blocks_for_span(0, 10 * MIN_WIDTH * MAX_BLOCKS - 1).width == 10 * MIN_WIDTH
