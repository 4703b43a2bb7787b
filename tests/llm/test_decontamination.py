import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.wu_manber import WuManber
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    make_ngrams,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_equals_sql, make_df, rows

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def compute_expected_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        for ngram in make_ngrams(split_words(item_text), 10):
            for start in (i for i, word in enumerate(words) if word == ngram[0]):
                if tuple(words[start : start + len(ngram)]) == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@given(
    st.text("ab\0", max_size=60),
    st.lists(st.text("ab\0", min_size=1, max_size=4)),
    st.randoms(),
)
def test_wu_manber_finds_all_occurrences(fragment, patterns, rng):
    text = (fragment * 30 + "ba" * 40).encode()
    substrings = [
        text[start : start + rng.randint(1, 70)]
        for start in rng.sample(range(len(text)), 6)
    ]
    patterns = sorted({*substrings, *map(str.encode, patterns)})
    matches = WuManber(pa.array(patterns)).find(np.frombuffer(text, np.uint8))
    assert sorted(zip(*matches)) == [
        (start, pattern_index)
        for start in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.benchmark_contamination(spark, sample_dir).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_equals_sql(result, sample_dir, queries.BENCHMARK_CONTAMINATION_SQL)


@pytest.mark.parametrize("table_bytes", [10**6, 1200])
def test_edge_cases_match_brute_force_in_single_or_multiple_passes(spark, table_bytes):
    rng = random.Random(1)
    long_item = generate_text(1, 25)
    short_item = generate_text(2, 10)
    items = [
        (10, long_item),
        (9, long_item),
        (2, short_item),
        (2, "One"),
        (None, "nul byte"),
        (4, None),
    ]
    items += [(5, "..."), (6, "école 薬局"), (7, "b a b")]
    halves = [" ".join(short_item.split()[:5]), " ".join(short_item.split()[5:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *halves,
        "s" + short_item,
        long_item.replace(" ", ",\n").replace("a", "A"),
    ]
    texts += [
        f"{generate_text(3, 120_000)} {short_item}",
        " ".join(rng.choices("ab", k=50)),
        short_item,
        short_item,
    ]

    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, items),
        10,
        table_bytes,
    )
    assert rows(
        result_df.select("doc_id", "n_words", "hit_words", "item_ids", "contaminated")
    ) == [
        (doc_id, *compute_expected_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]


def test_preserves_uncontaminated_rows(spark):
    texts = [(1, "a leak here"), (None, "clean"), (2, None), (2, None)]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts), "contaminated", "hit_words"
    )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, [(1, "LEAK")])
    )
    assert rows(clean_df, "doc_id") == [(2,), (2,), (None,)]
    assert_columns_preserved(clean_df, "contaminated", "hit_words")


def test_handles_empty_inputs(spark):
    empty_benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [])
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert rows(
        drop_contaminated(make_documents_df(spark, ["a"]), empty_benchmark_df)
    ) == [(0, "a")]
    assert rows(drop_contaminated(make_documents_df(spark, []), benchmark_df)) == []
