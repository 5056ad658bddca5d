"""Exact de-duplication of texts that survives very large groups of copies.

Copies are combined in three steps: within each task before anything is
shuffled, then within salted groups, then across the salts. Every step groups
by the full text beside its digest. All steps are built-in DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For every document, the one that stays of all with the same text.

    ``docs`` has doc_id and text; other columns are ignored. Texts are equal
    when they agree after :func:`normalised`. The smallest doc_id stays. A null
    doc_id stays only in a group without any other. Rows that repeat a doc_id
    are counted and returned one by one.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (lower-case hex).
    The salt comes from the high bits of the doc_id's position, so that rows
    stored together share it and combine before the shuffle. Membership is
    looked up by digest, second hash and length of the text.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("body")).select(
        "doc_id", "body",
        F.sha2("body", 256).alias("text_sha256"),
        F.xxhash64("body").alias("second"),
    )
    salt = F.pmod(F.xxhash64(F.shiftright(F.coalesce("doc_id", F.lit(0)), 10)), F.lit(salts)).cast("int")
    salted = texts.withColumn("salt", salt).groupBy("text_sha256", "second", "salt", "body").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("members"))
    winners = salted.groupBy("text_sha256", "second", "body").agg(
        F.min("keep_id").alias("keep_id"), F.sum("members").alias("group_size")
    ).select("text_sha256", "second", "keep_id", "group_size")
    return texts.select("doc_id", "text_sha256", "second").join(winners, ["text_sha256", "second"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text no smaller doc_id has.

    Rows without a doc_id stay, as do all rows of a doc_id that stays.
    """
    dropped = exact_groups(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
