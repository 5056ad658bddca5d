"""Random topics against a record-at-a-time model written from the definitions.

Results must also not depend on how the input is partitioned or on the width
of the arrival blocks used for stream time.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from records import records
from tickwise.operators import windows as W
from tickwise.operators.ordered import Blocks, with_running_sum, with_stream_time
from tickwise.operators.records import rekey

SIZE, GRACE = 9, 1

topics = st.lists(
    st.tuples(st.integers(0, 60), st.integers(-5, 5)), min_size=1, max_size=40
).map(lambda rows: [(i * 10, "k", t, v) for i, (t, v) in enumerate(rows)])


def stream_times(rows):
    out, best = {}, None
    for seq, _, t, _ in sorted(rows):
        best = t if best is None else max(best, t)
        out[seq] = best
    return out


def model_tumbling(rows):
    st_ = stream_times(rows)
    windows = {}
    for seq, _, t, v in sorted(rows):
        s = t - t % SIZE
        if s + SIZE > st_[seq] - GRACE:
            windows.setdefault(s, []).append((seq, v))
    return {s: (min(m)[1], len(m)) for s, m in windows.items()}


def model_sliding(rows, diff=SIZE):
    st_ = stream_times(rows)
    starts = {}
    for seq, _, t, _ in rows:
        for s in (t - diff, t + 1):
            starts[s] = min(starts.get(s, seq), seq)
    final, changes = {}, []
    for s, def_seq in starts.items():
        members = sorted((seq, v) for seq, _, t, v in rows if s <= t <= s + diff)
        if not members:
            continue
        born = max(def_seq, members[0][0])
        counted = [(q, v) for q, v in members if s + diff > st_[max(q, born)] - GRACE]
        if counted:
            final[s] = (min(counted)[1], len(counted))
        for u in [born] + [q for q, _ in members if q > born]:
            if s + diff > st_[u] - GRACE:
                changes.append((u, s, sum(1 for q, _ in members if q <= u)))
    return final, sorted(changes)


def spark_windows(df):
    return {r[W.START]: r["value"] for r in df.collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=topics, width=st.integers(1, 200), parts=st.integers(1, 5))
def test_windows_match_model(spark, rows, width, parts):
    df = records(spark, rows, shift=0).repartition(parts)
    timed = rekey(with_stream_time(df, blocks=Blocks(0, width)))
    expected_st = stream_times(rows)
    got_st = {r["seq"]: r[W.ST] for r in timed.collect()}
    assert got_st == expected_st

    tumbling = model_tumbling(rows)
    assert spark_windows(W.tumbling_first(timed)) == {s: v[0] for s, v in tumbling.items()}
    assert spark_windows(W.tumbling_count(timed)) == {s: v[1] for s, v in tumbling.items()}

    final, changes = model_sliding(rows)
    assert spark_windows(W.sliding_first(timed)) == {s: v[0] for s, v in final.items()}
    assert spark_windows(W.sliding_count(timed)) == {s: v[1] for s, v in final.items()}
    log = W.sliding_changelog(timed, how="count")
    assert sorted(tuple(r) for r in log.select("seq", W.START, "value").collect()) == changes

    total = with_running_sum(log, "value", ["seq", W.START], blocks=Blocks(0, width))
    running = [r["running_total"] for r in total.orderBy("seq", W.START).collect()]
    acc, expected_totals = 0, []
    for _, _, c in changes:
        acc += c
        expected_totals.append(acc)
    assert running == expected_totals


def test_copies_keep_stream_time(spark):
    # Replayed copies (same seq, same content) count once and do not move stream time.
    rows = [(0, "k", 5, 1), (0, "k", 5, 1), (10, "k", 3, 2), (20, "k", 30, 3), (20, "k", 30, 3)]
    timed = with_stream_time(records(spark, rows, shift=0), blocks=Blocks(0, 7))
    assert sorted((r["seq"], r[W.ST]) for r in timed.collect()) == [(0, 5), (10, 5), (20, 30)]
