"""Corpus pipeline: quality filtering, near-deduplication, substring deduplication, decontamination, tokenization.

Each stage is checkpointed to Parquet, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from wardcast.llm import bpe, decontamination, repeats, simhash
from wardcast.llm.queries import (
    read_table,
    fit_default_quality_model,
    standard_vocabulary,
)
from wardcast.runtime import checkpoint_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic, null and empty texts, using classifiers co-trained on the ``labels`` table."""
    return fit_default_quality_model(docs, read_table(spark, sf_dir, "labels")).filter(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null texts and texts with no words share a cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document, drop emptied texts and recompute ``n_chars``."""
    return repeats.remove_repeats(docs, min_bytes=50).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a whole ``benchmark`` item or any of its word 10-grams. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null and empty texts produce no tokens."""
    return bpe.encode_documents(docs, standard_vocabulary()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Extra columns are preserved, and empty input yields empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
