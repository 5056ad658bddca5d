"""History of every key's values, kept up to date by a streaming job.

A version is a run of neighbouring records of a key with equal values. Each
micro-batch appends the runs among its new records to the history table; runs
that continue an earlier one are joined to it when the table is read. So
records are read once, however long the history gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.records import accepted_records, decode_records, distinct_records, topic_quarantine
from tickwise.streaming.microbatch import BatchStore

RUNS_SCHEMA = "key string, value long, valid_from long, records long"
MARKS_SCHEMA = "last_seq long"
BLOCK = 1 << 16  # offsets whose records of one key are put in order together


def block_of(seq: str) -> Column:
    return F.floor(F.col(seq) / BLOCK)


def joined_runs(runs: DataFrame) -> DataFrame:
    """Runs (key, value, valid_from, records, block) with equal neighbours of a key and block made one."""
    order = Window.partitionBy("key", "block").orderBy("valid_from")
    starts = F.coalesce(F.col("value") != F.lag("value").over(order), F.lit(True))
    numbered = runs.withColumn("starts", starts.cast("long")).withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy("key", "block", "run").agg(
        F.min("value").alias("value"), F.min("valid_from").alias("valid_from"), F.sum("records").alias("records"))


def numbered_versions(runs: DataFrame) -> DataFrame:
    """Versions of every key from its runs (key, value, valid_from, records), numbered from 1.

    Neighbours are compared within blocks of offsets and, from one row for each
    key and block, across them, so that no task sorts all runs of a frequent key.
    """
    runs = runs.withColumn("block", block_of("valid_from"))
    order = Window.partitionBy("key", "block").orderBy("valid_from")
    inside = runs.withColumn("starts", F.coalesce(F.col("value") != F.lag("value").over(order), F.lit(False)).cast("long"))
    edges = inside.groupBy("key", "block").agg(
        F.min("valid_from").alias("first_from"), F.min_by("value", "valid_from").alias("first_value"),
        F.max_by("value", "valid_from").alias("last_value"), F.sum("starts").alias("inner"))
    blocks = Window.partitionBy("key").orderBy("block")
    new = F.coalesce(F.col("first_value") != F.lag("last_value").over(blocks), F.lit(True)).cast("long")
    edges = edges.withColumn("new", new).select(
        "key", "block", (F.sum(F.col("new") + F.col("inner")).over(blocks) - F.col("inner")).alias("version"),
        F.lead("first_from").over(blocks).alias("next_from"), F.lead("first_value").over(blocks).alias("next_value"))
    # The last run of a version knows where the next one starts; the others have null.
    after_from = F.coalesce(F.lead("valid_from").over(order), F.col("next_from"))
    after_value = F.coalesce(F.lead("value").over(order), F.col("next_value"))
    return inside.join(edges.hint("merge"), ["key", "block"]).select(
        "key", (F.col("version") + F.sum("starts").over(order)).alias("version"), "value", "valid_from", "records",
        after_from.alias("after_from"), after_value.alias("after_value"),
    ).groupBy("key", "version").agg(
        F.min("value").alias("value"), F.min("valid_from").alias("valid_from"),
        F.max(F.when(F.col("after_value") != F.col("value"), F.col("after_from"))).alias("valid_to"), F.sum("records").alias("records"))


class DueTimeHistory:
    """``foreachBatch`` handler that merges the usable keyed records of a topic into the history in ``root``.

    Records must arrive in offset order. Copies of earlier records are ignored,
    and a batch that is run again replaces its own runs. Records that can't be
    used go to the quarantine with a reason.
    """

    def __init__(self, root: str):
        self.store = BatchStore(root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, decoded = batch.sparkSession, decode_records(batch)
        self.store.write(topic_quarantine(decoded, keyed=True), "quarantine", batch_id)
        marks = self.store.read_previous(spark, "marks", MARKS_SCHEMA, batch_id)
        done = marks.agg(F.max("last_seq")).first()[0]
        usable = accepted_records(decoded, keyed=True).select("seq", "key", "value")
        fresh = distinct_records(usable if done is None else usable.where(F.col("seq") > done))
        # In blocks of offsets first, so that no task sorts all records of a frequent key.
        singles = fresh.select("key", "value", F.col("seq").alias("valid_from"), F.lit(1).cast("long").alias("records"),
                               block_of("seq").alias("block"))
        self.store.write(joined_runs(singles).select("key", "value", "valid_from", "records"), "runs", batch_id)
        self.store.write(marks.union(usable.select("seq")).agg(F.max("last_seq").alias("last_seq")), "marks", batch_id)

    def versions(self, spark: SparkSession) -> DataFrame:
        """Every version of every key: key, version, value, valid_from, valid_to (null for the latest) and records."""
        return numbered_versions(self.store.read(spark, "runs", RUNS_SCHEMA).drop("batch_id")).select(
            "key", "version", "value", "valid_from", "valid_to", "records")
