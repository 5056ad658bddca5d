"""First-write-wins state and delayed release of records once they fall due.

The release service keeps the first record of every key (later records of a
key are ignored, even with another value) and, on every tick of a clock,
emits each stored record whose due time (its value, epoch ms) has come. Here
ticks are multiples of ``tick`` ms since the epoch, and a record is seen by a
tick once its record time has been reached, so it is due on tick ``t`` when
``max(ts_ms, value) <= t``.

Modes: ``once`` emits a record on its first due tick only; ``repeat`` emits it
again on every later tick, never forgetting a released record. Batch calls bound the
tick range, because ``repeat`` produces keys x ticks rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.codecs import ceil_to

TICK_MS = 1000


def _ms(n: int) -> Column:
    return F.lit(int(n)).cast("long")


def first_per_key(records: DataFrame) -> DataFrame:
    """The record with the smallest ``seq`` of every key.

    A plain aggregate: map-side partial aggregation collapses a hot key to one
    row per task before the shuffle.
    """
    return records.groupBy("key").agg(
        F.min("seq").alias("seq"),
        F.min_by("ts_ms", "seq").alias("ts_ms"),
        F.min_by("value", "seq").alias("value"),
    ).select("seq", "key", "ts_ms", "value")


def shadowed_records(records: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Records that first-write-wins ignores, next to the record it kept.

    ``records`` must hold one row per ``seq``. The join on key lets adaptive
    execution split the partitions of hot keys (skew join).
    """
    kept = first_per_key(records) if kept is None else kept
    k = kept.select(
        "key", F.col("seq").alias("kept_seq"), F.col("value").alias("kept_value")
    )
    return (
        records.join(k, "key")
        .where(F.col("seq") != F.col("kept_seq"))
        .select(
            "seq",
            "key",
            "ts_ms",
            "value",
            "kept_seq",
            "kept_value",
            (F.col("value") == F.col("kept_value")).alias("same_value"),
        )
    )


def key_collisions(records: DataFrame) -> DataFrame:
    """Keys whose records carry more than one due time.

    ``records`` must hold one row per ``seq``. Counting is done in two
    aggregates, first by ``(key, value)`` and then by key, both combined
    map-side, so a hot key never lands whole in one task.
    """
    per_value = records.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("seq").alias("_seq")
    )
    per_key = per_value.groupBy("key").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min_by("value", "_seq").alias("kept_value"),
    )
    return per_key.where(F.col("distinct_values") >= 2).select(
        "key",
        F.col("records").cast("long"),
        "distinct_values",
        "kept_value",
        (F.col("distinct_values") - 1).alias("lost_values"),
    )


def due_at(kept: DataFrame) -> Column:
    """Earliest instant a stored record can be released: ``max(ts_ms, value)``."""
    return F.greatest(F.col("ts_ms"), F.col("value"))


def release_once(kept: DataFrame, until: int, tick: int = TICK_MS) -> DataFrame:
    """First due tick of every stored record, for ticks up to ``until``.

    Due times past ``until`` (up to the 64-bit maximum) are filtered before
    rounding, so rounding cannot overflow.
    """
    due = due_at(kept)
    return (
        kept.where(due <= _ms(until))
        .withColumn("tick_ms", ceil_to(due, tick))
        .where(F.col("tick_ms") <= _ms(until))
    )


def release_repeat(kept: DataFrame, first_tick: int, last_tick: int, tick: int = TICK_MS) -> DataFrame:
    """Every (record, tick) with the record due, for ticks in a closed range."""
    due = due_at(kept)
    start = F.greatest(ceil_to(due, tick), _ms(first_tick))
    return (
        kept.where(due <= _ms(last_tick))
        .where(start <= _ms(last_tick))
        .withColumn("tick_ms", F.explode(F.sequence(start, _ms(last_tick), _ms(tick))))
        .select("key", "value", "tick_ms")
    )


def release_audit(kept: DataFrame, first_tick: int, last_tick: int, tick: int = TICK_MS) -> DataFrame:
    """Each stored record on each tick of a closed range: skipped or accepted.

    A record is checked from the first tick at or after its arrival.
    """
    start = F.greatest(ceil_to(F.col("ts_ms"), tick), _ms(first_tick))
    return (
        kept.where(F.col("ts_ms") <= _ms(last_tick))
        .where(start <= _ms(last_tick))
        .withColumn("tick_ms", F.explode(F.sequence(start, _ms(last_tick), _ms(tick))))
        .select(
            "key",
            "value",
            "tick_ms",
            F.when(F.col("value") <= F.col("tick_ms"), F.lit("accepted"))
            .otherwise(F.lit("skipped"))
            .alias("decision"),
        )
    )


def release_history(kept: DataFrame, first_tick: int, last_tick: int, tick: int = TICK_MS) -> DataFrame:
    """:func:`release_audit` over a long range: for each key and decision, its first and last tick and their number.

    A stored record is skipped until it is due and accepted from then on, so each
    decision is one unbroken run of ticks, however long the range.
    """
    after = _ms(last_tick + tick)
    # Times outside the range are moved next to it, clear of the limits of 64 bits.
    arrived = F.greatest(ceil_to(F.least("ts_ms", after), tick), _ms(first_tick))
    due = F.greatest(ceil_to(F.greatest(F.least("value", after), _ms(0)), tick), arrived)
    runs = F.array(
        F.struct(F.lit("skipped").alias("decision"), arrived.alias("first_tick_ms"), (F.least(due, after) - _ms(tick)).alias("last_tick_ms")),
        F.struct(F.lit("accepted").alias("decision"), due.alias("first_tick_ms"), _ms(last_tick).alias("last_tick_ms")))
    return (
        kept.select("key", "value", F.explode(runs).alias("run"))
        .select("key", "run.decision", "value", "run.first_tick_ms", "run.last_tick_ms")
        .where(F.col("first_tick_ms") <= F.col("last_tick_ms"))
        .withColumn("ticks", F.expr(f"(last_tick_ms - first_tick_ms) div {tick} + 1"))
    )


def due_filter(kept: DataFrame, as_of: int) -> DataFrame:
    """Stored records due at ``as_of``, stamped with it. Only values are read."""
    return kept.where(F.col("value") <= _ms(as_of)).select(
        "key", "value", _ms(as_of).alias("tick_ms")
    )


def release_backlog(kept: DataFrame, ticks: DataFrame, first_tick: int, last_tick: int, step: int) -> DataFrame:
    """Stored, due and waiting keys on each tick of a regular grid.

    Each key contributes to two histograms over tick positions (first tick at
    which it is stored, first tick at which it is due); prefix sums over the
    grid give the counts. Work is one pass over the keys plus the grid, not
    keys x ticks. ``ticks`` holds ``tick_ms`` for every grid tick.
    """
    n = (last_tick - first_tick) // step

    def position(at: Column) -> Column:
        # Index of the first grid tick >= at, clipped to the grid start.
        idx = F.ceil((at - _ms(first_tick)) / F.lit(step)).cast("long")
        return F.greatest(idx, F.lit(0).cast("long"))

    # Both times of a key come from one row, so the keys are read once.
    times = F.create_map(F.lit("stored"), F.col("ts_ms"), F.lit("due"), due_at(kept))
    hist = (
        kept.select(F.explode(times).alias("kind", "at"))
        .where(F.col("at") <= _ms(last_tick))
        .groupBy(position(F.col("at")).alias("pos"))
        .pivot("kind", ["stored", "due"])
        .count()
    )
    grid = ticks.select(
        "tick_ms", ((F.col("tick_ms") - _ms(first_tick)) / F.lit(step)).cast("long").alias("pos")
    ).where(F.col("pos").between(0, n))
    upto = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (
        grid.join(hist, "pos", "left")
        .select(
            "tick_ms",
            F.sum(F.coalesce("stored", F.lit(0))).over(upto).cast("long").alias("stored"),
            F.sum(F.coalesce("due", F.lit(0))).over(upto).cast("long").alias("due"),
        )
    )
    return counted.withColumn("waiting", F.col("stored") - F.col("due"))


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Expected and actual releases, matched by key and value.

    Both have ``key, value, tick_ms``; every row of ``actual`` is one release.
    Both sides go through one aggregate instead of a join, so a pair that was
    released very often is combined before the shuffle.
    """
    none = F.lit(None).cast("long")
    sides = expected.select("key", "value", F.col("tick_ms").alias("expected"), none.alias("actual")).unionByName(
        actual.select("key", "value", none.alias("expected"), F.col("tick_ms").alias("actual")))
    return sides.groupBy("key", "value").agg(
        F.min("expected").alias("expected_tick_ms"),
        F.min("actual").alias("first_release_ms"),
        F.count("actual").alias("releases"),
    ).withColumn(
        "status",
        F.when(F.col("releases") == 0, F.lit("missing"))
        .when(F.col("expected_tick_ms").isNull(), F.lit("unexpected"))
        .otherwise(F.lit("released")),
    )


def missing_ticks(ticks: DataFrame, tick: int = TICK_MS, days: int = 1) -> DataFrame:
    """Unbroken runs of ticks that ``ticks`` lacks between its first and last ``tick_ms``.

    Neighbouring ticks are compared within spans of ``days`` and, from one row
    per span, across them, so that no task gets all ticks.
    """
    span = F.floor(F.col("tick_ms") / _ms(days * 86_400_000))
    present = ticks.select("tick_ms").distinct().withColumn("span", span)
    inside = present.select("tick_ms", F.lag("tick_ms").over(Window.partitionBy("span").orderBy("tick_ms")).alias("before"))
    edges = present.groupBy("span").agg(F.min("tick_ms").alias("tick_ms"), F.max("tick_ms").alias("last"))
    between = edges.select("tick_ms", F.lag("last").over(Window.orderBy("span")).alias("before"))
    return inside.unionByName(between).where(F.col("tick_ms") - F.col("before") > _ms(tick)).select(
        (F.col("before") + _ms(tick)).alias("first_missing_ms"),
        (F.col("tick_ms") - _ms(tick)).alias("last_missing_ms"),
        F.expr(f"(tick_ms - before) div {int(tick)} - 1").alias("missing_ticks"),
    )
