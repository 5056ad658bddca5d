"""Micro-batch handlers: retries, restarts and late records within a batch."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tickwise.sources.sinks import new_run_folder
from tickwise.sources.topics import EVENT_PAYLOADS_SCHEMA, TOPIC_RECORDS_SCHEMA, read_topic_stream
from tickwise.streaming import first_wins
from tickwise.streaming.arrivals import MARKS_SCHEMA, ArrivalLog
from tickwise.streaming.first_wins import RECORDS_PER_PART, released, state_on_disk
from tickwise.streaming.history import BLOCK, DueTimeHistory, numbered_versions
from tickwise.streaming.microbatch import BatchStore, run_available
from tickwise.streaming.window_jobs import WindowJob, final_windows, published_updates, running_totals
from compare import duckdb_rows, same_rows, spark_rows
from test_plans import plan
from tickwise.plans import jobs
from tickwise.plans.jobs import BROKER_WINDOW_COUNTS_SQL, arrival_stream, broker_window_job, clock_release, release_job, topic_repartition_job

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def raw(spark, rows):
    """Topic rows ``(offset, key, due_ms, record_ms)`` in wire form."""
    data = [
        (o, k.encode() if k is not None else None, v.to_bytes(8, "big", signed=True),
         EPOCH + dt.timedelta(milliseconds=t), None)
        for o, k, v, t in rows
    ]
    return spark.createDataFrame(data, TOPIC_RECORDS_SCHEMA)


def partitioned(spark, rows):
    """As :func:`raw`, each row led by its partition."""
    numbers = spark.createDataFrame([(r[0], r[1], i) for i, r in enumerate(rows)], "topic_partition long, log_offset long, i int")
    wire = raw(spark, [(i, *r[2:]) for i, r in enumerate(rows)]).withColumnRenamed("log_offset", "i")
    return numbers.join(wire, "i").drop("i")


def replay(spark, root, job, batches):
    """Give each of ``batches`` to ``job`` as a segment of its own; ``job()`` makes a new one, as a restart does."""
    for rows in batches:
        raw(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/source")
        job().run_available(read_topic_stream(spark, f"{root}/source", TOPIC_RECORDS_SCHEMA, None))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_release_over_restarts(spark):
    root = new_run_folder(spark, "test-release")
    replay(spark, root, lambda: release_job(root), [
        [(0, "a", 2000, 100), (1, "b", 5000, 200), (2, None, 1, 300)],
        [(0, "a", 2000, 100), (3, "a", 100, 2500), (4, "c", 0, 2600)],  # offset 0 again: a copy
        [(5, "d", 9000, 6100), (6, "b", 1, 6000)],
    ])
    # The clock ends at 6100 ms, so d isn't due. c is due at its own record time.
    assert rows(released(spark, root).drop("ts_ms")) == [(0, "a", 2000, 2000), (0, "b", 5000, 5000), (0, "c", 0, 3000)]
    assert rows(release_job(root).state(spark).select("key", "seq", "value")) == [("a", 0, 2000), ("b", 1, 5000), ("c", 4, 0), ("d", 5, 9000)]
    quarantine = BatchStore(root).read(spark, "quarantine", "seq long, reason string, value_bytes int")
    assert rows(quarantine.select("seq", "reason")) == [(2, "null_key")]


def event_job(root):
    return first_wins.FirstWinsJob(root, jobs._payloads_for_event_table, "date_time timestamp, number int")


def test_event_table_keeps_named_events_over_restarts(spark):
    root = new_run_folder(spark, "test-events")
    # Payloads made up for this test; some are broken on purpose.
    for payloads in (
        [(0, '{"name": "a", "number": 1}'), (1, '{"name": null, "number": 2}'), (2, '{"name": "b"'), (3, None), (4, "null"), (0, '{"name": "a", "number": 1}')],
        [(5, '{"name": "x", "other": 1}'), (6, None)],
        [(7, '{"name": "a", "number": 3}'), (8, '{"name": "", "number": 4}'), (9, '{"name": "A"}')],
    ):
        data = [(o, None, None if p is None else p.encode(), EPOCH) for o, p in payloads]
        spark.createDataFrame(data, EVENT_PAYLOADS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/source")
        event_job(root).run_available(read_topic_stream(spark, f"{root}/source", EVENT_PAYLOADS_SCHEMA, None))
    assert rows(event_job(root).state(spark).select("key", "seq", "number")) == [("", 8, 4), ("A", 9, 0), ("a", 0, 1)]
    quarantine = BatchStore(root).read(spark, "quarantine", "log_offset long, reason string")
    assert rows(quarantine.select("log_offset", "reason")) == [(2, "malformed"), (5, "unknown_field")]


def test_event_table_parses_a_payload_once(spark):
    usable, _ = jobs._payloads_for_event_table(spark.createDataFrame([(0, None, b"{}", EPOCH)], EVENT_PAYLOADS_SCHEMA))
    grouped = first_wins.first_records(usable.withColumn("topic_partition", F.lit(0)), ["date_time", "number"])
    assert plan(grouped).count("parseJson") == 1


def test_batch_that_runs_again_releases_once(spark):
    root = new_run_folder(spark, "test-retry")
    job = release_job(root)
    schema = "topic_partition long, key string, seq long, ts_ms long, value long, last_seq long, last_ts_ms long"
    first = spark.createDataFrame([(0, "a", 0, 100, 2000, 0, 100), (1, "a", 0, 2500, 1, 0, 2500)], schema)
    second = spark.createDataFrame([(0, "a", 0, 100, 2000, 7, 4000), (1, "b", 1, 300, 1, 1, 300)], schema)
    for batch, batch_id in ((first, 0), (first, 0), (second, 1), (second, 1)):
        job.keep(batch, batch_id)
    assert rows(released(spark, root).drop("ts_ms")) == [(0, "a", 2000, 2000), (1, "a", 1, 3000), (1, "b", 1, 1000)]


def test_lost_job_folder_is_an_error(spark):
    job = release_job(new_run_folder(spark, "test-lost"))
    schema = "topic_partition long, key string, seq long, ts_ms long, value long, last_seq long, last_ts_ms long"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job.keep(spark.createDataFrame([], schema), 3)


def test_repeat_mode_emits_all_due_records_on_each_new_tick(spark):
    root = new_run_folder(spark, "test-repeat")
    replay(spark, root, lambda: release_job(root, "repeat"), [
        [(0, "a", 500, 1100)],
        [(1, "b", 500, 1900)],
        [(2, "c", 500, 3100)],
    ])
    # a is due at 1100 ms, after tick 1000. The second batch reaches no new tick.
    assert rows(released(spark, root).select("key", "tick_ms")) == [("a", 3000), ("b", 3000)]


def test_late_record_in_same_batch_changes_nothing(spark):
    root = new_run_folder(spark, "test-window")
    job = WindowJob(root, kind="tumbling", measure="first")
    # Offset 2 arrives after stream time moved to 28: window [18, 27) is closed for it.
    job(raw(spark, [(0, "x", 100, 9), (1, "x", 300, 28), (2, "x", 400, 26), (3, "x", 500, 27)]), 0)
    job(raw(spark, [(4, "x", 200, 8)]), 1)
    got = {r["window_start_ms"]: r["value"] for r in final_windows(spark, root).collect()}
    assert got == {9: 100, 27: 300}


def test_sliding_updates_and_totals_per_batch(spark):
    root = new_run_folder(spark, "test-sliding")
    job = WindowJob(root, kind="sliding", measure="count", running_total=True)
    job(raw(spark, [(0, "x", 1, 100)]), 0)
    job(raw(spark, [(0, "x", 1, 100), (1, "x", 1, 105)]), 1)  # offset 0 again: a copy
    job(raw(spark, [(2, "x", 1, 200), (3, "x", 1, 100)]), 2)  # offset 3 is too late for its windows
    got = rows(published_updates(spark, root).select("batch_id", "window_start_ms", "value"))
    assert got == [(0, 91, 1), (1, 96, 2), (1, 101, 1), (2, 191, 1)]
    assert rows(running_totals(spark, root).select("batch_id", "batch_total", "running_total")) == [(0, 1, 1), (1, 3, 4), (2, 1, 5)]


def test_partitions_lose_no_record_to_each_other(spark):
    root = new_run_folder(spark, "test-partitions")
    # Partition 1 is slow: its offsets and times lie far behind those of partition 0.
    WindowJob(root, kind="tumbling", measure="count")(partitioned(spark, [
        (0, 7, "x", 1, 900), (0, 8, "x", 2, 901), (1, 3, "x", 3, 902)]), 0)
    job = WindowJob(root, kind="tumbling", measure="count")  # as after a restart
    job(partitioned(spark, [(1, 4, "x", 4, 903), (2, 0, "x", 5, 904), (0, 8, "x", 2, 901), (0, 9, "x", 6, 5_000_000)]), 1)
    job(partitioned(spark, [(1, 5, "x", 7, 905), (0, 10, "x", 8, 906)]), 2)  # too late in partition 0 only
    assert rows(job.windows(spark)) == [("1", 900, 909, 6, 5), ("1", 4_999_995, 5_000_004, 1, 6)]
    assert rows(published_updates(spark, root).where("window_start_ms = 900").select("batch_id", "value")) == [(0, 3), (1, 5), (2, 6)]
    assert rows(job.open_windows(spark, 2).select("window_start_ms")) == [(4_999_995,)]


def test_broker_windows_match_their_sql(spark, small):
    got = spark_rows(broker_window_job(spark, small).drop("first_value"))
    ok, diff = same_rows(got, duckdb_rows(small, BROKER_WINDOW_COUNTS_SQL))
    assert ok, diff


def test_clock_releases_while_the_topic_is_quiet(spark):
    root = new_run_folder(spark, "test-clock")

    def read(records):
        log, job = clock_release(root)
        raw(spark, records).coalesce(1).write.mode("append").parquet(f"{root}/source")
        run_available(read_topic_stream(spark, f"{root}/source", TOPIC_RECORDS_SCHEMA, None), log, f"{root}/arrivals/checkpoint")
        job.run_available(arrival_stream(spark, root))

    read([(0, "a", 2000, 100), (1, "b", 9000, 5500), (2, "c", 1, 300)])
    clock_release(root)[1].tick(spark, 5999, 0)
    clock_release(root)[1].tick(spark, None, 1)
    # c arrived when the clock stood at 5500.
    first = [("a", 2000, 2000, 100)]
    assert rows(released(spark, root).drop("topic_partition")) == first
    clock_release(root)[1].tick(spark, 9100, 2)
    assert rows(released(spark, root).drop("topic_partition")) == first + [("b", 9000, 9000, 5500), ("c", 1, 6000, 5500)]
    # d was due before the last tick, but is stored only now.
    read([(3, "d", 6000, 6100), (4, "a", 9500, 6200)])
    clock_release(root)[1].tick(spark, 8000, 3)
    assert rows(released(spark, root).drop("topic_partition"))[-1] == ("d", 6000, 7000, 6100)


def written_plans(job):
    """Plans of what ``job`` writes from now on, by the name of the folder."""
    plans, write = {}, job.store.write
    job.store.write = lambda df, name, batch_id: (plans.update({name: plan(df)}), write(df, name, batch_id))
    return plans


def test_arrival_log_reads_a_batch_once(spark):
    root = new_run_folder(spark, "test-log")
    raw(spark, [(0, "a", 1, 100), (1, None, 1, 200), (2, "b", 1, -5), (3, "a", 1, 50), (3, "a", 1, 50)]).write.parquet(f"{root}/source")
    log = ArrivalLog(root)
    plans = written_plans(log)
    log(spark.read.schema(TOPIC_RECORDS_SCHEMA).parquet(f"{root}/source"), 0)
    for name in ("quarantine", "records"):
        assert "InMemoryTableScan" in plans[name]
    assert "FileScan" not in plans["marks"]
    # Records that lie by partition and block are not shuffled again for their stream time.
    assert "hashpartitioning(topic_partition" in plans["records"]
    assert rows(log.store.read(spark, "records", ArrivalLog.SCHEMA.removesuffix(", batch_id long")).select("seq", "key", "stream_time_ms")) == [(0, "a", 100), (3, "a", 100)]
    assert rows(log.store.read(spark, "quarantine", "seq long, reason string").select("seq", "reason")) == [(1, "null_key"), (2, "bad_time")]
    assert rows(log.store.read(spark, "marks", MARKS_SCHEMA)) == [(0, 3, 100, 0)]


def test_arrival_log_of_unusable_records(spark):
    log = ArrivalLog(new_run_folder(spark, "test-log-empty"))
    log(raw(spark, [(0, "a", 1, 100)]), 0)
    log(raw(spark, [(1, None, 1, 200)]), 1)
    log(raw(spark, []), 2)
    log(raw(spark, [(0, "a", 1, 100), (2, "b", 1, 50)]), 3)
    assert rows(log.store.read(spark, "records", ArrivalLog.SCHEMA.removesuffix(", batch_id long")).select("seq", "stream_time_ms")) == [(0, 100), (2, 100)]


def test_wall_clock_needs_no_new_record(spark):
    root = new_run_folder(spark, "test-wall-clock")
    log, job = clock_release(root)
    now = int(time.time() * 1000)
    log(raw(spark, [(0, "soon", now + 3000, now), (1, "later", now + 3_600_000, now)]), 0)
    job.run_available(arrival_stream(spark, root))
    query = job.start_clock(spark)
    try:
        deadline = time.time() + 90
        while not released(spark, root).count() and time.time() < deadline:
            time.sleep(1)
    finally:
        query.stop()
    assert [r["key"] for r in released(spark, root).collect()] == ["soon"]


def test_value_history_over_restarts(spark):
    root = new_run_folder(spark, "history")
    # The second batch repeats a record of the first and continues its version; its last record comes twice.
    first, second = [(0, "a", 5, 0), (1, "b", 7, 0), (2, "a", 6, 0), (3, None, 1, 0)], [(2, "a", 6, 0), (4, "a", 6, 0), (70_000, "a", 5, 0), (70_000, "a", 5, 0)]
    for _ in range(2):  # a batch that is run again changes nothing
        DueTimeHistory(root)(raw(spark, first), 0)
    for _ in range(2):
        DueTimeHistory(root)(raw(spark, second), 1)
    assert sorted(map(tuple, DueTimeHistory(root).versions(spark).collect())) == [
        ("a", 1, 5, 0, 2, 1), ("a", 2, 6, 2, 70_000, 2), ("a", 3, 5, 70_000, None, 1), ("b", 1, 7, 1, None, 1)]


def test_versions_across_blocks_of_offsets(spark):
    # 5 goes on over three blocks, 6 starts in the middle of one and 7 with one.
    runs = [("a", 5, 1, 2), ("a", 5, BLOCK + 1, 1), ("a", 5, 2 * BLOCK, 1), ("a", 6, 2 * BLOCK + 9, 3), ("a", 7, 9 * BLOCK, 1), ("b", 5, 2, 1)]
    got = numbered_versions(spark.createDataFrame(runs, "key string, value long, valid_from long, records long"))
    assert rows(got.select("key", "version", "value", "valid_from", F.coalesce("valid_to", F.lit(-1)), "records")) == [
        ("a", 1, 5, 1, 2 * BLOCK + 9, 4), ("a", 2, 6, 2 * BLOCK + 9, 9 * BLOCK, 3), ("a", 3, 7, 9 * BLOCK, -1, 1), ("b", 1, 5, 2, -1, 1)]


def test_new_keys_are_not_brought_together(spark):
    job, plans = release_job(new_run_folder(spark, "test-keys"), None), {}
    write = job.store.write
    job.store.write = lambda df, name, batch_id: (plans.update({name: plan(df)}), write(df, name, batch_id))
    schema = "topic_partition long, key string, seq long, ts_ms long, value long, last_seq long, last_ts_ms long"
    job.keep(spark.createDataFrame([(0, "a", 0, 100, 2000, 0, 100)], schema), 0)
    assert "hashpartitioning(topic_partition" not in plans["state"]


def test_keys_are_sorted_in_tasks_of_fixed_size(spark, monkeypatch):
    monkeypatch.setattr(first_wins, "KEYS_PER_TASK", 2)
    job, plans = release_job(new_run_folder(spark, "test-sorted")), {}
    write = job.store.write
    job.store.write = lambda df, name, batch_id: (plans.update({name: plan(df)}), write(df, name, batch_id))
    schema = "topic_partition long, key string, seq long, ts_ms long, value long, last_seq long, last_ts_ms long"
    job.keep(spark.createDataFrame([(0, str(i), i, 100, 2000, i, 100) for i in range(5)], schema), 0)
    assert "NULLS FIRST, 3), REPARTITION_BY_NUM" in plans["state"]


def test_state_has_parts_for_all_records(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    with state_on_disk(spark, 100 * RECORDS_PER_PART - 1):
        assert spark.conf.get(name) == "100"
    assert spark.conf.get(name) == before


def test_final_windows_take_the_last_update(spark):
    root = new_run_folder(spark, "test-final")
    for batch_id, at in enumerate([[0, 900_000], [5, 400_000]]):
        WindowJob(root, kind="sliding", measure="count", grace=10**6)(raw(spark, [(2 * batch_id + i, "x", 1, t + 100) for i, t in enumerate(at)]), batch_id)
    got = {r["window_start_ms"]: r["value"] for r in final_windows(spark, root).collect()}
    assert got == {91: 1, 96: 2, 101: 1, 900_091: 1, 400_091: 1}


def test_first_batch_of_windows_is_read_once(spark):
    root = new_run_folder(spark, "test-first-batch")
    raw(spark, [(0, "a", 7, 100), (1, None, 8, 200), (2, "b", 9, -5), (3, "a", 6, 199), (3, "a", 6, 199)]).write.parquet(f"{root}/source")
    job = WindowJob(root, kind="tumbling", measure="first")
    plans = written_plans(job)
    job(spark.read.schema(TOPIC_RECORDS_SCHEMA).parquet(f"{root}/source"), 0)
    for name in ("quarantine", "parts"):
        assert "InMemoryTableScan" in plans[name]
    # No earlier records are looked up, and no updates compared.
    assert "Join" not in plans["updates"] and plans["updates"].count("FileScan") == 1
    final = final_windows(spark, root)
    assert "Join" not in plan(final) and plan(final).count("FileScan") == 1
    assert rows(final) == [("1", 99, 108, 7), ("1", 198, 207, 8)]
    assert rows(job.store.read(spark, "quarantine", "seq long, reason string").select("seq", "reason")) == [(2, "bad_time")]
    # A second batch changes a window, and only its last value counts.
    counts = WindowJob(f"{root}/counts", kind="tumbling", measure="count")
    counts(raw(spark, []), 0)
    counts(raw(spark, [(0, None, 1, 100), (1, "a", 1, 200)]), 1)
    counts(raw(spark, [(2, "a", 1, 201)]), 2)
    assert rows(final_windows(spark, f"{root}/counts")) == [("1", 99, 108, 1), ("1", 198, 207, 2)]


def test_repartitioned_topic(spark, small):
    rows = topic_repartition_job(spark, small).collect()
    old = duckdb_rows(small, "SELECT DISTINCT topic_partition, log_offset, key, value FROM partitioned_records")
    assert sorted((r.topic_partition, r.log_offset) for r in rows) == sorted((r[0], r[1]) for r in old)
    assert len({(r.new_partition, r.position) for r in rows}) == len(rows)
    assert len({(r.key, r.new_partition) for r in rows if r.key is not None}) == len({r.key for r in rows if r.key is not None})
    last = {}
    for r in sorted(rows, key=lambda r: (r.topic_partition, r.log_offset)):
        assert r.position > last.get((r.key, r.topic_partition), -1)
        last[r.key, r.topic_partition] = r.position
