"""Builders of small in-memory record tables for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.ordered import with_stream_time
from tickwise.operators.records import rekey

# 2024-01-01 00:00:00 UTC in epoch ms, a multiple of 9 and of 1000.
T0 = 1704067200000


def records(spark: SparkSession, rows: list[tuple], shift: int = T0) -> DataFrame:
    """``(seq, key, ts_ms, value)`` rows with times given as offsets from ``shift``."""
    data = [(s, k, t + shift, v) for s, k, t, v in rows]
    return spark.createDataFrame(data, "seq long, key string, ts_ms long, value long")


def timed(spark: SparkSession, rows: list[tuple], constant_key: bool = True) -> DataFrame:
    df = with_stream_time(records(spark, rows))
    return rekey(df) if constant_key else df


def shifted(rows: list[tuple], cols: tuple[int, ...], shift: int = T0) -> list[tuple]:
    """Subtract ``shift`` from the given columns of collected rows."""
    return [tuple(v - shift if i in cols and v is not None else v for i, v in enumerate(r)) for r in rows]
