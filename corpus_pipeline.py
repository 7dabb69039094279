"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus
tables. Its output is checkpointed to Parquet and read back as the next stage's input, so losing an
executor requires recomputing at most part of one stage.

Stages retain rows with null or duplicate IDs and null or empty text, unless they are near duplicates of
each other. Columns not in :data:`DOCUMENT_COLUMNS` are dropped. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from galewire.llm import packing, passages, secret_scan, simhash, toxicity
from galewire.llm.frames import read_table
from galewire.session import new_working_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS).withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the corpus labels scores as more likely toxic than not."""
    return toxicity.drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), toxicity.corpus_model(spark, sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates using SimHash, keeping the document with the lowest ID in each group."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_bits=4
    )


def trim_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping each only in the first document that contains it."""
    return _recompute_char_counts(
        passages.remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, preserving the rest of each document."""
    ledger = secret_scan.SecretLedger(spark, new_working_folder(spark, "secret_ledger"))
    return _recompute_char_counts(
        ledger.scan(docs.select(*DOCUMENT_COLUMNS)).withColumn(
            "text", secret_scan.redacted()
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest that assigns each document chunk a position in a 1,024-token sequence."""
    return packing.packing_manifest(docs, capacity=1024)


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", trim_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order, writing each result to a subdirectory of ``output_dir`` named after the stage."""
    output_dir = output_dir or new_working_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
