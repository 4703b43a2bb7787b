"""Ready-to-run corpus queries. Each takes a session and a directory of ``<table>.parquet`` inputs.

Large outputs, such as token ids or retained text, are reported as digests. Where a query can be
expressed in SQL, the DuckDB equivalent is defined next to it, and tests check that the two match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, sharding, warc
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.frames import text_or_empty
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.pretokens import resolve_tokenizer_path
from tallyhouse.llm.quality import resample_by_importance
from tallyhouse.llm.repeated_passages import find_repeated_passages
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.words import WORD_PATTERN
from tallyhouse.sources.scratch import new_scratch_path

BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(_read_texts(spark, data_dir)).drop("row_key")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = f"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '{WORD_PATTERN}')"""
_PHRASES_SQL = """unnest(list_transform(
    range(1, len(words) - size + 2),
    lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, {_PHRASES_SQL}
    FROM items WHERE size > 0),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place, {_PHRASES_SQL}
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
          FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's unigram token count and the log-probability of its segmentation."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return count_tokens(_read_texts(spark, data_dir), model_path).drop("text")


def shuffled_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, shards: int = 16
) -> DataFrame:
    """Shuffle all documents into shards of equal row counts, and list where each was written."""
    docs = read_table(spark, data_dir, "documents")
    sharded = sharding.write_shards(
        docs, output or new_scratch_path(spark, "shards"), shards
    )
    text_bytes = text_or_empty().cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and read the records back."""
    archive_dir = output or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    tokenizer_path = resolve_tokenizer_path(BPE_TOKENIZER, tokenizer_dir)
    encoded = bpe.encode_texts(
        _read_texts(spark, data_dir), tokenizer_path, packed=True
    ).drop("text")
    return bpe.decode_tokens(encoded, tokenizer_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what substring deduplication removes from each document.

    Each 50-byte substring is kept only in the first document that contains it.
    """
    deduplicated = find_repeated_passages(_read_texts(spark, data_dir))
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights targeting the documents labelled good, and flag sampled rows."""
    labels = read_table(spark, data_dir, "labels")
    return resample_by_importance(_read_texts(spark, data_dir), labels).drop("row_key")
