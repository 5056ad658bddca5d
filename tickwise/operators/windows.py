"""Time windows over keyed records, with late data judged by stream time.

Input rows carry ``seq``, ``key``, ``ts_ms``, ``value`` and ``stream_time_ms``
(see :func:`tickwise.operators.ordered.with_stream_time`). Times are integer
milliseconds. Output rows are ``key, window_start_ms, window_end_ms, value``.

Fixed windows (tumbling and hopping) are ``[s, s + size)`` with ``s`` a
multiple of ``advance``. A record joins a window only while the window is
open: ``s + size > stream_time - grace``, tested per window.

Sliding windows are ``[s, s + diff]``, both ends included, and exist only where
the data puts them: a record at ``t`` defines the starts ``t - diff`` and
``t + 1``. A window is born at the later of its first defining record and its
first member. Because stream time never decreases in arrival order,
stream time at ``max(seq_m, born)`` is the larger of the stream times at the
two, so a member counts when both its own stream time and the window's birth
stream time are below ``s + diff + grace``. Every quantity is then an ordinary
aggregate per ``(key, s)``.

No operator here partitions by key alone: groups are ``(key, window start)``,
so one hot key (or the constant key used by re-keyed topologies) spreads over
all its windows. Overlapping windows hold a record many times. So records are
first brought together by key and a span of window starts, and copied to their
windows only there. ``tasks`` says how many tasks share that work: a fixed number
for so many records (see :func:`window_tasks`), as Spark sizes tasks by the
records and not by their copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.codecs import floor_to
from tickwise.operators.ordered import BLOCK, plan_blocks, with_running_sum

START = "window_start_ms"
END = "window_end_ms"
ST = "stream_time_ms"
# Span of sliding-window starts that are worked out together.
BUCKET_MS = 4096
# Records that one task copies to their windows, about ten times each.
RECORDS_PER_TASK = 1 << 17


def _ms(n: int) -> Column:
    return F.lit(int(n)).cast("long")


def window_tasks(records: int) -> int:
    """Number of tasks among which to deal so many records for overlapping windows; some even for few records."""
    return max(8, -(-records // RECORDS_PER_TASK))


# --- membership -------------------------------------------------------------


def _spread(records: DataFrame, first: Column, last: Column, step: int, span: int, tasks: int | None) -> DataFrame:
    """One row per record and window start from ``first`` to ``last``, ``step`` apart.

    These starts lie less than ``span`` apart. Records are brought together by
    key and bucket of starts, at most two for each record, and spread only there.
    All rows of a window share a ``place``, by which they are partitioned.
    """
    length = -(-max(BUCKET_MS, span) // step) * step
    buckets = F.array_distinct(F.array(floor_to(first, length), floor_to(last, length)))
    # One column places a key's bucket, as a constant key can't be part of a partitioning.
    placed = records.withColumn("bucket", F.explode(buckets)).withColumn("place", F.xxhash64("key", "bucket"))
    placed = placed.repartition(tasks, "place") if tasks else placed.repartition("place")
    starts = F.sequence(F.greatest(first, F.col("bucket")), F.least(last, F.col("bucket") + _ms(length - step)), _ms(step))
    return placed.withColumn(START, F.explode(starts))


def combined_records(records: DataFrame, length: int) -> DataFrame:
    """Records of one key and millisecond as one row, apart by how far stream time is ``ahead`` of them.

    Beyond ``length``, the span in which windows take a record, the distance no
    longer matters. So a millisecond has few rows however many records it had.
    Rows have the first offset ``seq`` with its ``value``, and the number ``n`` of records.
    Records that still have their block of arrival, by which they are partitioned, are
    combined within it, without a shuffle.
    """
    placed = [c for c in ("topic_partition", BLOCK) if BLOCK in records.columns and c in records.columns]
    ahead = F.least(F.col(ST) - F.col("ts_ms"), _ms(length + 1)).alias("ahead")
    return records.groupBy(*placed, "key", "ts_ms", ahead).agg(
        F.min("seq").alias("seq"), F.min_by("value", "seq").alias("value"), F.count(F.lit(1)).alias("n")).drop(*placed)


def tumbling_members(records: DataFrame, size: int, grace: int) -> DataFrame:
    """Records that join their tumbling window, with ``window_start_ms``."""
    start = floor_to(F.col("ts_ms"), size)
    return records.withColumn(START, start).where(
        F.col(START) + _ms(size) > F.col(ST) - _ms(grace)
    )


def late_records(records: DataFrame, size: int, grace: int) -> DataFrame:
    """Every record with its tumbling window start and a ``late`` flag."""
    start = floor_to(F.col("ts_ms"), size)
    return records.withColumn(START, start).withColumn(
        "late", ~(F.col(START) + _ms(size) > F.col(ST) - _ms(grace))
    )


def needed_grace(records: DataFrame, size: int) -> DataFrame:
    """How many records need which grace, at the least, to join their tumbling window.

    Records have ``window_start_ms`` and stream time, as :func:`late_records` gives them.
    """
    grace = F.greatest(F.col(ST) - F.col(START) - _ms(size - 1), _ms(0))
    return records.groupBy(grace.alias("grace_ms")).agg(F.count(F.lit(1)).alias("records"))


def hopping_pairs(records: DataFrame, size: int, advance: int, tasks: int | None = None) -> DataFrame:
    """One row per record and hopping window that contains it, open or not.

    A record at ``t`` lies in the windows whose start is a multiple of
    ``advance`` in ``(t - size, t]``: ``ceil(size / advance)`` at most. Such
    windows need no record to define them.
    """
    t = F.col("ts_ms")
    pairs = _spread(records, floor_to(t - _ms(size), advance) + _ms(advance), floor_to(t, advance), advance, size, tasks)
    return pairs.withColumn("member", F.lit(True)).withColumn("defines", F.lit(True))


def _with_end(df: DataFrame, length: int) -> DataFrame:
    return df.withColumn(END, F.col(START) + _ms(length))


# --- fixed windows ------------------------------------------------------------


def first_per_window(members: DataFrame, size: int) -> DataFrame:
    """Value of the earliest-arriving member of each window."""
    out = members.groupBy("key", START).agg(F.min_by("value", "seq").alias("value"))
    return _with_end(out, size).select("key", START, END, "value")


def count_per_window(members: DataFrame, size: int) -> DataFrame:
    """Number of members of each window."""
    out = members.groupBy("key", START).agg(F.count(F.lit(1)).alias("value"))
    return _with_end(out, size).select("key", START, END, "value")


def first_changelog(members: DataFrame, size: int) -> DataFrame:
    """One update per member of a tumbling window: the window's first value by arrival so far.

    The earliest member arrives before every other member, so every update
    of a window carries the window's first value. That value comes from a
    hash aggregate joined back to the members, which adaptive execution can
    split when one window is hot, rather than from a window function that
    would put the whole window in one task. There are about as many windows as
    records, so they are never broadcast.
    """
    firsts = members.groupBy("key", START).agg(F.min_by("value", "seq").alias("_first"))
    out = members.select("seq", "key", START).join(firsts.hint("merge"), ["key", START])
    return _with_end(out, size).select("seq", "key", START, END, F.col("_first").alias("value"))


def hopping_changelog(records: DataFrame, size: int = 9, advance: int = 1, grace: int = 0, tasks: int | None = None) -> DataFrame:
    """One update per record and open hopping window: the window's first value by arrival so far.

    Records are shuffled once, before they are copied to their windows. A
    window is worked out in one task, as in :func:`sliding_changelog`.
    """
    members = hopping_pairs(records, size, advance, tasks).where(F.col(ST) < _limit(size, grace))
    arrived = Window.partitionBy("place", "key", START).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _with_end(members, size).select("seq", "key", START, END, F.first("value").over(arrived).alias("value"))


def tumbling_first(records: DataFrame, size: int = 9, grace: int = 1) -> DataFrame:
    return first_per_window(tumbling_members(records, size, grace), size)


def tumbling_count(records: DataFrame, size: int = 9, grace: int = 1) -> DataFrame:
    return count_per_window(tumbling_members(records, size, grace), size)


def _hopping(records: DataFrame, size: int, advance: int, grace: int, tasks: int | None) -> DataFrame:
    pairs = hopping_pairs(combined_records(records, size + grace), size, advance, tasks)
    return _with_end(window_aggregates(pairs, size, grace).where("cnt > 0"), size)


def hopping_first(records: DataFrame, size: int = 9, advance: int = 1, grace: int = 0, tasks: int | None = None) -> DataFrame:
    return _hopping(records, size, advance, grace, tasks).select("key", START, END, F.col("first_value").alias("value"))


def hopping_count(records: DataFrame, size: int = 9, advance: int = 1, grace: int = 0, tasks: int | None = None) -> DataFrame:
    return _hopping(records, size, advance, grace, tasks).select("key", START, END, F.col("cnt").alias("value"))


# --- sliding windows ------------------------------------------------------------


def sliding_pairs(records: DataFrame, diff: int, tasks: int | None = None) -> DataFrame:
    """One row per record and candidate start ``s`` in ``[t - diff, t + 1]``.

    ``member`` marks ``s <= t`` (the record lies in ``[s, s + diff]``) and
    ``defines`` marks the two starts the record creates.
    """
    t = F.col("ts_ms")
    return (
        _spread(records, t - _ms(diff), t + _ms(1), 1, diff + 2, tasks)
        .withColumn("member", F.col(START) <= t)
        .withColumn("defines", F.col(START).isin(t - _ms(diff), t + _ms(1)))
    )


def _limit(length: int, grace: int) -> Column:
    # A window still takes updates while stream time is below this bound.
    return F.col(START) + _ms(length + grace)


def window_aggregates(pairs: DataFrame, length: int, grace: int, *more: Column) -> DataFrame:
    """Aggregates of every candidate window, per ``key`` and start.

    ``pairs`` are :func:`combined_records` spread over their windows. The
    aggregates are the stream times ``def_st`` and ``mem_st`` at the first
    defining record and the first member, and the number ``cnt`` and first value of
    the members that came in time. Stream time never decreases with ``seq``, so
    that at the first of some records is their smallest. ``more`` aggregates may
    use ``time`` (stream time, as far as it matters) and ``counted``.
    """
    timed = pairs.withColumn("time", F.col("ts_ms") + F.col("ahead"))
    counted = F.col("member") & (F.col("time") < _limit(length, grace))
    return timed.withColumn("counted", counted).groupBy("key", "place", START).agg(
        F.min(F.when(F.col("defines"), F.col("time"))).alias("def_st"),
        F.min(F.when(F.col("member"), F.col("time"))).alias("mem_st"),
        F.sum(F.when(F.col("counted"), F.col("n")).otherwise(_ms(0))).alias("cnt"),
        F.min_by("value", F.when(F.col("counted"), F.col("seq"))).alias("first_value"),
        *more,
    ).drop("place")


def sliding_aggregate(records: DataFrame, diff: int = 9, grace: int = 1, tasks: int | None = None) -> DataFrame:
    """Final ``first`` and ``count`` of every live sliding window."""
    pairs = sliding_pairs(combined_records(records, diff + grace), diff, tasks)
    live = window_aggregates(pairs, diff, grace).where(window_live(diff, grace))
    return _with_end(live, diff).select(
        "key", START, END, F.col("first_value").alias("first"), F.col("cnt").alias("count")
    )


def window_live(length: int, grace: int, prefix: str = "") -> Column:
    """A window exists once defined and joined, and is open at its birth."""
    defined, joined = F.col(f"{prefix}def_st"), F.col(f"{prefix}mem_st")
    return (
        defined.isNotNull()
        & joined.isNotNull()
        & (F.greatest(defined, joined) < _limit(length, grace))
        & (F.col(f"{prefix}cnt") > 0)
    )


def sliding_first(records: DataFrame, diff: int = 9, grace: int = 1, tasks: int | None = None) -> DataFrame:
    return sliding_aggregate(records, diff, grace, tasks).select(
        "key", START, END, F.col("first").alias("value")
    )


def sliding_count(records: DataFrame, diff: int = 9, grace: int = 1, tasks: int | None = None) -> DataFrame:
    return sliding_aggregate(records, diff, grace, tasks).select(
        "key", START, END, F.col("count").alias("value")
    )


def sliding_changelog(records: DataFrame, diff: int = 9, grace: int = 1, how: str = "count", tasks: int | None = None) -> DataFrame:
    """Every update of every sliding window, unmerged.

    A window updates at its birth and at each later member's arrival while
    stream time allows; ``how`` is ``count`` (members so far) or ``first``
    (value of the earliest member so far). Records are shuffled once, before
    they are spread over their windows. A window is worked out in one task, in
    order of arrival; it holds no more than arrived for ``diff`` milliseconds
    of one key, and spills where that is too much for memory.
    """
    if how not in ("count", "first"):
        raise ValueError(f"unknown measure {how!r}")
    pairs = sliding_pairs(records, diff, tasks)
    arrived = Window.partitionBy("place", "key", START).orderBy("seq")
    whole = arrived.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = arrived.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    member, seq = F.col("member"), F.col("seq")
    value = F.count(F.when(member, seq)) if how == "count" else F.first(F.when(member, F.col("value")), ignorenulls=True)
    rows = pairs.select(
        "seq", "key", START, ST, "member", value.over(so_far).alias("value"),
        F.min(F.when(F.col("defines"), seq)).over(whole).alias("defined"), F.min(F.when(member, seq)).over(whole).alias("joined"))
    born = F.greatest("defined", "joined")
    updates = rows.where(
        F.col("defined").isNotNull() & F.col("joined").isNotNull() & (F.col(ST) < _limit(diff, grace))
        & ((seq == born) | (member & (seq > born))))
    return _with_end(updates, diff).select("seq", "key", START, END, "value")


def trailing_counts(times: DataFrame, length: int) -> DataFrame:
    """For every time in ``ts_ms``: the number of rows from ``length`` ms before it through itself.

    Each row enters the count at its own time and leaves it ``length + 1`` ms
    later. A running sum over these steps takes time in proportion to the rows,
    however long the window.
    """
    t, one = F.col("ts_ms"), _ms(1)
    steps = times.select(F.explode(F.array(
        F.struct(t.alias("ts_ms"), one.alias("step"), one.alias("rows")),
        F.struct((t + _ms(length + 1)).alias("ts_ms"), (-one).alias("step"), _ms(0).alias("rows")))).alias("s")).select("s.*")
    combined = steps.groupBy("ts_ms").agg(F.sum("step").alias("step"), F.sum("rows").alias("rows"))
    blocks = plan_blocks(times, "ts_ms", max_blocks=1 << 14)
    return with_running_sum(combined, "step", ["ts_ms"], "records", blocks).where("rows > 0").select("ts_ms", "records")


def retained(windows: DataFrame, as_of: Column, retention: int = 300_000) -> DataFrame:
    """Windows a store keeps at ``as_of``: start after ``as_of - retention``."""
    return windows.where(F.col(START) > as_of - _ms(retention))
