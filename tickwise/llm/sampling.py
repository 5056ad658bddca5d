"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_label(labelled: DataFrame, label: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label, picked by a hash of doc_id.

    Also returns the share of each label's rows that was picked. Labels are a
    closed set, so one row for each reaches the driver.
    """
    counts = {r[0]: r[1] for r in labelled.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    shares = {k: min(1.0, per_label / n) for k, n in counts.items()}
    ticket = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    picked = F.lit(False)
    for k, share in shares.items():
        picked = picked | ((F.col(label) == k) & (ticket < F.lit(int(share * (1 << 30)))))
    return labelled.where(picked & F.col("text").isNotNull()), shares
