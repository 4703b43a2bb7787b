import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries, repeated_passages
from tallyhouse.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
    read_stored_columns,
    with_clashing_columns,
)
from tests.support import sort_rows, rows


def deduplicate_brute_force(docs, length):
    """Yield each document's ID, retained bytes, and removed spans as (start, length) pairs."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_window = {}
    for doc_id, text in sort_rows(texts):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_doc_by_window[text[start : start + length]] != doc_id:
                removal_mask[start : start + length] = b"x" * length
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"x+", removal_mask)]
        yield doc_id, bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        ), spans


def assert_matches_brute_force(spark, docs, length, **options):
    result = find_repeated_passages(
        make_documents_df(spark, docs), length, **options
    ).collect()
    actual = [
        (row.doc_id, bytes(row.kept_bytes), [*map(tuple, row.removed_spans)])
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(deduplicate_brute_force(docs, length))
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(docs)


def test_sample_deduplication_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, kept_bytes, spans in deduplicate_brute_force(
        read_stored_columns(sample_dir, "documents", "doc_id", "text"), 50
    ):
        removed_size = sum(length for _, length in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + removed_size, removed_size, len(spans), digest)
        )
    assert any(span_count > 1 for *_, span_count, _ in expected)
    assert rows(queries.repeated_passages(spark, sample_dir)) == sorted(expected)


def test_edge_case_rows_match_brute_force(spark):
    text = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    unshared_text = generate_text(3, 30)
    window = "0123456789" * 4 + "abcdefghij"
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), text),
        (2**62, replace_words(text, [30])),
        (None, text),
    ]
    docs += [
        (20, unshared_text * 3),
        (20, unshared_text * 3),
        (21, window),
        (22, window[:49]),
        (23, window[49] + window),
    ]
    docs += [
        (24, window * 2),
        (25, long_text),
        (26, long_text[-9000:] + "!"),
        (27, "a" * 100_000),
    ]
    assert_matches_brute_force(spark, docs, 50, block_bytes=50_000)


def test_duplicate_rows_get_identical_spans_across_partitions(spark, as_if_large):
    passage = generate_text(1, 20)
    prefix = generate_text(2, 20)
    docs = [(1, passage), *[(2, f"{prefix} {passage}")] * 600, (3, prefix)]
    assert_matches_brute_force(spark, docs, 50, block_bytes=5000)
    result_df = find_repeated_passages(make_documents_df(spark, docs), block_bytes=5000)
    assert max(rows(result_df.groupBy(F.spark_partition_id()).count(), "count")) < (
        400,
    )


@pytest.mark.parametrize("length", [2, 9, 50])
def test_removed_spans_do_not_depend_on_anchor_frequency(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_passages, "_FREQUENT_WINDOWS", 60)
    monkeypatch.setattr(repeated_passages, "_CROWDED_WINDOWS", 400)
    rng = random.Random(length)
    parts = [generate_text(n, rng.randint(1, 14)) for n in range(40)] + ["ab" * 40]
    weights = [1 / rank for rank in range(1, 42)]
    docs = [
        (rng.randrange(100), "".join(rng.choices(parts, weights, k=12)))
        for _ in range(120)
    ]
    assert_matches_brute_force(
        spark, docs, length, block_bytes=4000, memory_bytes=20_000
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = "x" + generate_text(4, 20) + "x"
    texts = [f"é{passage}é", f"left ©{passage}è right", f" {passage}\n", None, ""]
    docs_df = make_documents_df(spark, texts).selectExpr("*", "77L AS n_chars")
    docs_df = with_clashing_columns(docs_df, "block", "label", "kept_bytes", "others")
    cleaned_df = remove_repeated_passages(docs_df).cache()
    assert cleaned_df.dtypes == docs_df.dtypes
    assert rows(cleaned_df, "doc_id", "text", "n_chars") == [
        (0, texts[0], 77),
        (1, "left  right", 11),
        (3, None, 77),
        (4, "", 77),
    ]
    assert_columns_preserved(cleaned_df, "block", "label", "kept_bytes", "others")


@pytest.mark.parametrize(
    "docs", [[], [(1, None)], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]]
)
def test_input_without_repeated_passages_is_unchanged(spark, docs):
    assert rows(remove_repeated_passages(make_documents_df(spark, docs))) == docs
