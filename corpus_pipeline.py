"""A corpus pipeline: from raw documents to the token ids of the clean ones.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``docs`` has at
least doc_id, text and lang; all stages but the last return its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import byte_pairs, decontamination, exact_dedup, language_id, near_dedup
from tickwise.sources.sinks import new_run_folder


def identify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return language_id.drop_unidentified(docs, language_id.fit_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold phrases of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    return byte_pairs.encode_documents(docs, byte_pairs.read_ranks())


STAGES = [
    ("language", identify),
    ("exact copies", remove_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each is written and read again."""
    work = new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
