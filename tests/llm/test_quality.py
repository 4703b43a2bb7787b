import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.frames import compute_histogram
from tallyhouse.llm.quality import (
    FEATURE_BUCKETS,
    gumbel_noise,
    hash_ngrams,
    filter_by_importance,
    resample_by_importance,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, get_physical_plan, rows

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def make_quality_corpus(num_docs):
    """Generate synthetic texts: plain at even ids, uppercase with exclamation marks at odd ids."""
    rng = random.Random(1)
    words = generate_text(1, 50).split()
    texts = [
        " ".join(rng.choices(words, k=rng.randint(20, 200))) for _ in range(num_docs)
    ]
    return [
        text.upper().replace(" ", "!! ") if n % 2 else text
        for n, text in enumerate(texts)
    ]


def test_hashes_unigrams_and_bigrams_within_each_document():
    doc_indices, buckets = hash_ngrams(pa.array(["ab, ab", None, "ab", "Ab"]))
    assert doc_indices.tolist() == [0, 0, 0, 2, 3, 0, 0]
    assert buckets[0] == buckets[2] == buckets[3] and len(set(buckets)) == 5


def test_histogram_counts_all_ngrams_across_partitions(spark):
    texts = [*EDGE_CASE_TEXTS, *make_quality_corpus(50), generate_text(2, 150_000)]
    docs_df = make_documents_df(spark, texts).repartition(5)
    histogram = compute_histogram(
        docs_df, lambda batch: hash_ngrams(batch["text"])[1], FEATURE_BUCKETS
    )
    expected = np.bincount(hash_ngrams(pa.array(texts))[1], minlength=FEATURE_BUCKETS)
    assert (histogram == expected).all()


def test_gumbel_max_samples_in_proportion_to_weights(spark):
    trials_df = spark.range(20_000).selectExpr(
        "id", "explode(array(1, 3, 6)) AS weight"
    )
    perturbed_score = F.log("weight") + gumbel_noise(F.col("id"), F.col("weight"))
    sampled_df = trials_df.groupBy("id").agg(
        F.max_by("weight", perturbed_score).alias("weight")
    )
    for weight, count in rows(sampled_df.groupBy("weight").count()):
        assert count / 20_000 == pytest.approx(weight / 10, abs=0.012)


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(
    spark, large_sample_dir
):
    docs_df = queries.read_table(spark, large_sample_dir, "documents")
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    resampled_df = resample_by_importance(
        docs_df, labels_df.filter("doc_id % 2 = 0").drop("toxic")
    )
    held_out_df = resampled_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        rows(held_out_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))))
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, large_sample_dir):
    docs_df = queries.read_table(spark, large_sample_dir, "documents")
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    resampled_df = resample_by_importance(
        docs_df, labels_df.filter("doc_id % 4 <> 1")
    ).select("doc_id", "keep")
    held_out_df = resampled_df.join(labels_df.filter("doc_id % 4 = 1"), "doc_id")
    category = F.expr(
        "CASE WHEN quality = 0 THEN 'bad' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    keep_rates = dict(
        rows(held_out_df.groupBy(category).agg(F.avg(F.col("keep").cast("int"))))
    )
    assert (
        keep_rates["clean"] > 0.98
        and keep_rates["bad"] < 0.05
        and keep_rates["toxic"] < 0.1
    )


def test_excludes_toxic_documents_but_tolerates_isolated_toxic_word(spark):
    # "grelk" is an insult made up for this test.
    clean_texts = make_quality_corpus(100)[::2]
    texts = [
        f"{text} grelk Grelk GRELK" if n % 2 else text
        for n, text in enumerate(clean_texts)
    ]
    texts += [" ".join([*clean_texts * 20, "grelk"]), None, ""]
    labels = [(n, None, n % 2) for n in range(30)] + [
        (1, None, 0),
        (32, 1, None),
        (None, 1, 1),
    ]
    labels = make_df(spark, f"{LABEL_SCHEMA}, toxic INT", labels)
    resampled_df = resample_by_importance(
        make_documents_df(spark, texts), labels, k=len(texts)
    )
    assert rows(resampled_df, "doc_id", "toxic", "keep") == [
        *((n, n % 2 == 1, n % 2 == 0) for n in range(51)),
        (51, False, False),
        (52, False, False),
    ]


def test_assigns_unique_rank_to_each_sample_document(spark, sample_dir):
    ranked_rows = rows(queries.quality_selection(spark, sample_dir), "draw", "keep")
    num_selected = sum(keep for _, keep in ranked_rows)
    assert ranked_rows == [(rank, rank <= num_selected) for rank in range(1, 1001)]


def test_samples_exactly_k_rows_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, make_quality_corpus(100))
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(40)])
    samples = [
        rows(
            resample_by_importance(df, labels_df, k=30, max_labels=20).filter("keep"),
            "doc_id",
        )
        for df in (docs_df, docs_df.repartition(3))
    ]
    assert samples[0] == samples[1]
    assert [doc_id % 2 for (doc_id,) in samples[0]] == [0] * 30


@pytest.mark.parametrize("k", [0, 137, None])
def test_filter_keeps_sampled_rows_without_shuffle(spark, as_if_large, sample_dir, k):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    labels_df = queries.read_table(spark, sample_dir, "labels")
    resampled_df = resample_by_importance(
        docs_df.repartition(3), labels_df, k, seed=5
    ).filter("keep")
    filtered_df = filter_by_importance(docs_df, labels_df, k, seed=5)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert rows(filtered_df) == rows(docs_df.join(resampled_df, "doc_id", "left_semi"))


def test_handles_edge_case_rows_and_labels(spark):
    texts = make_quality_corpus(40)
    long_docs = [(50 + n, " ".join(texts[n::2] * 50)) for n in (0, 1)]
    texts += [None, "", " \n", (None, texts[0]), (2, texts[2]), *long_docs]
    labels = [(n, 1 - n % 2) for n in range(30)] + [
        (1, 1),
        (31, None),
        (None, 1),
        (40, 1),
        (99, 0),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts), "row_key", "good", "keep", "quality"
    )
    filtered_df = filter_by_importance(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    assert rows(filtered_df, "doc_id") == [
        *zip(sorted([2, 50, *range(0, 40, 2)])),
        (None,),
    ]
    assert_columns_preserved(filtered_df, "row_key", "good", "keep", "quality")


def test_handles_empty_labels_and_empty_input(spark):
    empty_labels_df = make_df(spark, LABEL_SCHEMA, [])
    assert rows(
        filter_by_importance(
            make_documents_df(spark, ["a", "?", None]), empty_labels_df
        )
    ) == [(0, "a"), (1, "?")]
    assert (
        rows(filter_by_importance(make_documents_df(spark, []), empty_labels_df)) == []
    )
