import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import fingerprints
from tallyhouse.llm.fingerprints import merge_sketches, build_sketch, with_sketch
from tallyhouse.llm.words import extract_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
    make_ngrams,
    with_clashing_columns,
    split_words,
)
from tests.support import make_df, get_physical_plan, rows


def shingles(text):
    return set(make_ngrams(split_words(text), 5))


def estimate_similarities(spark, pairs, k):
    df = make_df(
        spark, "n INT, a STRING, b STRING", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    df = with_sketch(with_sketch(df, "a", "a", k), "b", "b", k)
    a = F.col("a")
    b = F.col("b")
    metrics = fingerprints.estimate_jaccard(a, b, k), fingerprints.estimate_containment(
        a, b, k
    )
    estimates_df = df.select("n", *metrics, fingerprints.estimate_cardinality(a, k))
    return [row[1:] for row in rows(estimates_df)]


def test_sketch_contains_k_smallest_shingle_hashes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e " * 900,
        *(generate_text(n, n) for n in (4, 5, 2052, 2053, 20_000)),
    ]
    shingle_rows = [
        (n, " ".join(shingle))
        for n, text in enumerate(texts)
        for shingle in shingles(text)
    ]
    hashes = rows(
        make_documents_df(spark, shingle_rows).select(
            "doc_id", F.xxhash64(F.split("text", " "))
        )
    )
    sketches_df = with_sketch(make_documents_df(spark, texts), k=16)
    assert "Python" not in get_physical_plan(
        sketches_df
    ) and "Exchange" not in get_physical_plan(sketches_df)
    assert rows(sketches_df, "doc_id", "sketch") == [
        (n, [value for doc_id, value in hashes if doc_id == n][:16])
        for n in range(len(texts))
    ]


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingles_are_hashed_as_arrays_without_slicing(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in (2, 4, 6, 2047 + size, 2048 + size)),
    ]
    docs_df = make_documents_df(
        spark, [*texts, (0, "a repeated id"), (0, "a repeated id"), (None, "no id")]
    )
    starts_sql = f"sequence(1, greatest(size(words) - {size - 1}, 1))"
    hashes_sql = f"transform({starts_sql}, at -> xxhash64(slice(words, at, {size})))"
    expected_df = docs_df.withColumn("words", extract_words(F.col("text"))).selectExpr(
        "doc_id",
        f"IF(size(words) > 0, sort_array(array_distinct({hashes_sql})), array())",
    )
    sketches_df = docs_df.repartition(1).select(
        "doc_id", build_sketch(F.col("text"), 4096, size).alias("s")
    )
    assert "xxhash64(" in get_physical_plan(
        sketches_df
    ) and "xxhash64(slice(" not in get_physical_plan(sketches_df)
    assert rows(sketches_df) == rows(expected_df)


def test_lowercasing_and_word_delimiters_are_ascii_only(spark):
    non_ascii_codes = [
        *range(128, 600),
        0x212A,
        0xD7FF,
        0xE000,
        0xFFFF,
        0x10400,
        0x10FFFF,
    ]
    texts = [
        "".join(f"A{chr(code)}z" for code in codes)
        for codes in (range(128), non_ascii_codes)
    ]
    texts += ["".join(texts), *EDGE_CASE_TEXTS]
    words_df = make_documents_df(spark, texts).select(
        "doc_id", extract_words(F.col("text"))
    )
    assert rows(words_df) == [
        (n, None if t is None else split_words(t)) for n, t in enumerate(texts)
    ]


def test_estimates_are_exact_for_small_sets(spark):
    text = generate_text(1, 24)
    pairs = [
        (text, replace_words(text, [23])),
        (text, f"{text} more"),
        (None, "?"),
        ("", "a"),
        ("a", ""),
    ]
    assert estimate_similarities(spark, pairs, 128) == [
        (19 / 21, 19 / 20, 20),
        (20 / 21, 1, 20),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = [
        (
            f"{generate_text(1, overlap)} {generate_text(2, 3000)}",
            f"{generate_text(3, 6000)} {generate_text(1, overlap)}",
        )
        for overlap in (0, 1000, 9000, 30_000)
    ]
    for texts, (jaccard, containment, cardinality) in zip(
        pairs, estimate_similarities(spark, pairs, 512)
    ):
        a, b = map(shingles, texts)
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=0.06)
        assert containment == pytest.approx(len(a & b) / len(a), abs=0.08)
        assert cardinality == pytest.approx(len(a), rel=0.13)


def test_merged_chunk_sketches_match_full_document_sketch(spark):
    words = generate_text(4, 3000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ] * 2
    full_docs = [(1, " ".join(words)), (2, None), (None, "alone")]
    merged_df = merge_sketches(
        with_sketch(make_documents_df(spark, chunks + full_docs[1:])), "doc_id"
    )
    assert rows(merged_df) == rows(
        with_sketch(make_documents_df(spark, full_docs)), "doc_id", "sketch"
    )


def test_handles_clashing_columns_and_empty_input(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, ["Same words", "same, words"]), "sketch", "x"
    )
    sketches_df = with_sketch(docs_df)
    assert (
        sketches_df.select(fingerprints.sketch_to_hex(F.col("sketch")))
        .distinct()
        .count()
        == 1
    )
    assert_columns_preserved(sketches_df, "x")
    assert (
        rows(merge_sketches(with_sketch(make_documents_df(spark, [])), "doc_id")) == []
    )
