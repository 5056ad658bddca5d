"""Each query against its reference SQL, on the small and the odd dataset.

A query ``name`` in a plans module has its DuckDB SQL beside it as
``NAME_SQL``; both read the same tables.
"""

from __future__ import annotations

import pytest

from compare import duckdb_rows, same_rows, spark_rows
from tickwise.plans import audits, events, jobs, records, windows

MODULES = [audits, records, windows, events, jobs]
# Streaming jobs replay the topic several times; they run on the small data only.
STREAMING = {
    "broker_release_job",
    "delayed_release_job", "delayed_release_restart", "streaming_first_per_key", "json_event_load_job",
    "tumbling_window_job", "hopping_window_job", "sliding_window_job", "sliding_count_total_job",
}


def pairs():
    found = []
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn) and fn.__module__ == module.__name__:
                    found.append((name, fn, getattr(module, attr)))
    return sorted(found, key=lambda p: p[0])


PAIRS = pairs()


def test_every_query_with_sql_is_found():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_small(spark, small, name, fn, sql):
    ok, diff = same_rows(spark_rows(fn(spark, small)), duckdb_rows(small, sql))
    assert ok, diff


ODD = [p for p in PAIRS if p[0] not in STREAMING]


@pytest.mark.parametrize("name,fn,sql", ODD, ids=[p[0] for p in ODD])
def test_odd(spark, odd, name, fn, sql):
    ok, diff = same_rows(spark_rows(fn(spark, odd)), duckdb_rows(odd, sql))
    assert ok, diff
