"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes a session, the previous stage's output, and the directory containing the other
inputs (``labels`` and ``benchmark``). All stages except the last preserve the input columns.
Every stage accepts an empty DataFrame and passes extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import (
    bpe,
    decontamination,
    near_duplicates,
    quality,
    repeated_passages,
)
from tallyhouse.llm.pretokens import resolve_tokenizer_path
from tallyhouse.llm.queries import BPE_TOKENIZER, read_table
from tallyhouse.sources.scratch import stage


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, dropping toxic, null and blank texts."""
    return quality.filter_by_importance(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in a document with a smaller id, and drop documents left blank."""
    return repeated_passages.remove_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null text yields no tokens."""
    return bpe.encode_texts(docs, resolve_tokenizer_path(BPE_TOKENIZER)).drop("text")


STAGES = [
    ("quality_classifier", select_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
