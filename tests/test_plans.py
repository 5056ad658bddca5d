"""Physical plans: no Python in batch operators, pruned scans, no global window."""

from __future__ import annotations

import pytest

from tickwise.operators.ordered import ROWS_PER_TASK, blocks_for_span
from tickwise.plans import events, records, windows

QUERIES = [
    records.first_per_key, records.release_due_once, records.key_collisions, windows.tumbling_first,
    windows.hopping_count, windows.sliding_count, windows.window_changelog, windows.running_total,
    events.json_ingest, events.result_replay,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_python_in_batch_plans(spark, small, fn):
    text = plan(fn(spark, small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(records.first_per_key(spark, small))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "headers" not in scan


def test_stream_time_window_is_partitioned_by_block(spark, small):
    text = plan(windows.tumbling_first(spark, small))
    assert "hashpartitioning(_blk" in text


def test_sliding_windows_shuffle_records_before_they_are_spread_over_starts(spark, small):
    text = plan(windows.sliding_count(spark, small))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert any("(place" in line for line in exchanges)
    assert not any("window_start_ms" in line for line in exchanges)


@pytest.mark.parametrize("fn", [
    windows.hopping_changelog, windows.hopping_first_per_key, windows.hopping_count_per_key, windows.sliding_count_per_key,
    windows.window_changelog], ids=lambda f: f.__name__)
def test_overlapping_windows_are_made_in_tasks_of_fixed_size(spark, small, fn):
    exchanges = [line for line in plan(fn(spark, small)).splitlines() if "Exchange" in line]
    assert any("(place" in line and "REPARTITION_BY_NUM" in line for line in exchanges)
    # Windows are neither shuffled nor broadcast.
    assert not any("window_start_ms" in line or "BroadcastExchange" in line and "_first" in line for line in exchanges)
    assert "BroadcastHashJoin [key" not in plan(fn(spark, small))


@pytest.mark.parametrize("fn", [windows.tumbling_first, windows.sliding_first_per_key, windows.hopping_count, windows.running_total], ids=lambda f: f.__name__)
def test_records_are_dealt_by_their_number(spark, small, fn):
    exchanges = [line for line in plan(fn(spark, small)).splitlines() if "Exchange hashpartitioning" in line]
    assert any("(_blk" in line and "REPARTITION_BY_NUM" in line for line in exchanges)
    # What the session's partitions hold is one row for each block and task, or one for each window.
    others = [line for line in exchanges if "REPARTITION_BY_NUM" not in line]
    assert all("(_blk" in line or "window_start_ms" in line for line in others)


def test_blocks_are_dealt_to_more_tasks_for_more_rows():
    assert blocks_for_span(0, 10**9, rows=100 * ROWS_PER_TASK).tasks == 100
