import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import GOLDEN_RATIO_64, mix64
from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallyhouse.llm.prefix_filter import PrefixIndex
from tallyhouse.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    extract_weighted_shingles,
)
from tallyhouse.operators.components import IncrementalComponents
from tests.brute_force import find_connected_components
from tests.llm.support import (
    assert_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
    read_stored_columns,
    make_ngrams,
    with_clashing_columns,
    split_words,
)
from tests.support import rows


def count_shingles(text):
    return Counter(make_ngrams(split_words(text), 5))


def compute_similarity(x, y):
    """Compute probability Jaccard similarity from its definition, grouping shingles with equal weights."""
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(
            n * max(Fraction(c, a), Fraction(d, b))
            for (c, d), n in weight_pairs.items()
        )
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def compute_expected_pairs(texts):
    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        for shingle in [text or "", *shingle_counts[doc_id]]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return {
        (a, b)
        for a, b in candidate_pairs
        if not shingle_counts[a]
        or compute_similarity(shingle_counts[a], shingle_counts[b]) >= Fraction(4, 5)
    }


def compute_expected_clusters(texts):
    clusters = find_connected_components(texts, compute_expected_pairs(texts))
    return sorted(
        (doc_id, min(cluster), len(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    )


def make_near_duplicate_corpus():
    """Build a corpus of edited copies of one text, chained edits and short texts sharing a passage."""
    rng = random.Random(1)
    base = generate_text("base", 200)
    passage = generate_text("passage", 60)
    texts = [
        replace_words(base, rng.sample(range(200), rng.randint(1, 6)), f"m{n}x")
        for n in range(70)
    ]
    texts += [replace_words(text, [rng.randrange(200)], "again") for text in texts[:25]]
    texts += [
        f"{passage} {generate_text(n % 40, rng.randint(3, 30))}" for n in range(90)
    ]
    return dict(enumerate(texts))


def test_probability_jaccard_is_exact_and_signatures_approximate_it():
    rng = random.Random(2)
    lines = [generate_text(n, 8) for n in range(6)]
    texts = [
        " ".join(rng.choices(lines, [9, 5, 1, 1, 1, 1], k=rng.randint(1, 30)))
        for _ in range(12)
    ]
    shingles = extract_weighted_shingles(pa.array(texts), 5)
    signatures = compute_signatures(shingles, 4096)
    for a, b in combinations(range(len(texts)), 2):
        expected = float(
            compute_similarity(count_shingles(texts[a]), count_shingles(texts[b]))
        )
        assert probability_jaccard(shingles.of(a), shingles.of(b)) == pytest.approx(
            expected
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.035
        )


def test_early_stopping_does_not_change_signature():
    shingles = extract_weighted_shingles(
        pa.array([generate_text(1, 40) + " so be it" * 9]), 5
    )
    random_bits = mix64(
        shingles.hashes + GOLDEN_RATIO_64 * np.arange(500, dtype=np.uint64)[:, None]
    )
    arrival_times = (
        np.cumsum(-np.log(((random_bits >> 24) + 0.5) / 2**40), axis=0)
        / shingles.weights
    )
    registers = (random_bits & 2**24 - 1) * 64 >> 24
    min_indices = [
        np.argmin(np.where(registers == n, arrival_times, np.inf)) for n in range(64)
    ]
    assert (
        compute_signatures(shingles, 64)[0]
        == shingles.hashes[np.mod(min_indices, arrival_times.shape[1])]
    ).all()


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = compute_expected_clusters(
        dict(read_stored_columns(sample_dir, "documents", "doc_id", "text"))
    )
    assert sum(not keep for *_, keep in expected) > 73
    assert rows(queries.near_duplicates(spark, sample_dir)) == expected


def test_finds_all_near_duplicates_in_oversized_buckets(spark, as_if_large):
    texts = make_near_duplicate_corpus()
    clusters_df = cluster_near_duplicates(make_documents_df(spark, texts.items())).drop(
        "row_key"
    )
    assert rows(clusters_df) == compute_expected_clusters(texts)


def test_prefix_filter_has_full_recall_and_few_false_positives(spark):
    texts = make_near_duplicate_corpus()
    index = PrefixIndex(
        make_documents_df(spark, texts.items()).toDF("node", "text"), 0.8 - 1e-9, 5
    )
    candidate_pairs = {
        pair
        for pairs_df in index.open_pairs(IncrementalComponents())
        for pair in rows(pairs_df)
    }
    assert compute_expected_pairs(texts) <= candidate_pairs
    assert len(candidate_pairs) < len(texts) ** 2 / 10


def test_keeps_one_unchanged_row_per_cluster(spark, as_if_large, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    clusters = compute_expected_clusters(dict(rows(docs_df, "doc_id", "text")))
    canonical_ids = {doc_id for doc_id, *_, keep in clusters if keep}
    duplicated_df = docs_df.union(docs_df.filter("doc_id % 7 = 0"))
    assert rows(drop_near_duplicates(duplicated_df)) == [
        r for r in rows(docs_df) if r[0] in canonical_ids
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(3, 150_000)
    texts = [
        (9, None),
        (8, ""),
        (7, "?!"),
        (6, "Hi there"),
        (5, "hi, THERE!"),
        (None, "hi there"),
    ]
    texts += [
        (4, long_text),
        (3, replace_words(long_text, [-1])),
        (2, "twice"),
        (2, "twice"),
        (2, "other"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts), "row_key", "node", "keep", "digest"
    )
    deduplicated_df = drop_near_duplicates(docs_df).cache()
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == [(2,), (2,), (3,), (5,), (7,), (8,)]
    assert_columns_preserved(deduplicated_df, "row_key", "node", "keep", "digest")


def test_handles_empty_input(spark):
    assert rows(drop_near_duplicates(make_documents_df(spark, []))) == []
