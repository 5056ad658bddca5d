"""The operators of this package, applied to the tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    alignment, byte_pairs, decontamination, exact_dedup, language_id, merkle, mixing, near_dedup, repeated_passages,
    secret_scan, token_files, toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """True for the quarter of documents from which no model may learn."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document that stays of all with the same text."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it are phrases of benchmark items."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit_language_model(docs.where(~held_out()))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out() & F.col("toxic").isNotNull())
    model = toxicity.fit_toxicity_model(docs.join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document in compressed token files, as read back from them."""
    return token_files.round_trip(_table(spark, folder, "documents"), token_files.read_tokenizer())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secret_scan.scan_secrets(_table(spark, folder, "documents"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_pairs.encoding_digests(_table(spark, folder, "documents"), byte_pairs.read_ranks())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the smallest document it is linked to through near duplicates."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long passages that occur more than once."""
    return repeated_passages.removal_digests(_table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and what it says of a copy in which some character counts are one too high.

    The copy differs where 7 divides the checksum of doc_id. Its rows are checked
    with the siblings of the stored rows.
    """
    docs = _table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    copied = {"n_chars": F.col("n_chars").cast("long") + F.when(changed, 1).otherwise(0)}
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*map(F.col, columns)).alias("leaf"),
                         merkle.row_digest(*(copied.get(c, F.col(c)) for c in columns)).alias("copied"))
    proofs = merkle.manifest(leaves, "lang", "doc_id").withColumn(
        "folded_root", merkle.proven_root(F.col("copied"), F.col("siblings"), F.col("path")))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(F.lower(F.hex("siblings")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    found = alignment.align_documents(_table(spark, folder, "documents"), token_files.read_tokenizer(), alignment.read_piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)


# Sources in order of their names get these weights in turn, and the mix repeats half of the corpus.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    mixed = mixing.mix_sources(
        _table(spark, folder, "documents"), lambda sources: [MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i in range(len(sources))], MIX_SHARE)
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")
