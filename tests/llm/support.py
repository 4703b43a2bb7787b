"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "!!! ???",
    "One",
    "ÉCOLE école 薬局 😀😀",
    "nul\x00byte",
    "a" * 3000,
]


def make_documents_df(spark, texts):
    """Build a documents DataFrame from (doc_id, text) tuples, or from plain texts numbered from 0."""
    records = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, records)


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghijk", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_words(text, positions, prefix="x"):
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def split_words(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def make_ngrams(words, size):
    """Return all n-grams of ``size`` words. A shorter, non-empty input yields a single n-gram."""
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def read_stored_columns(data_dir, table, *columns):
    return [
        *zip(
            *pq.read_table(f"{data_dir}/{table}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    ]


def with_clashing_columns(df, *names):
    """Add columns that collide with an operator's column names, one that needs quoting and a map column."""
    extra_columns = [f"'mine' AS `{name}`" for name in (*names, "row", "a.b")]
    return df.selectExpr("*", *extra_columns, "map('k', 1) AS tags")


def assert_columns_preserved(df, *names):
    values = df.selectExpr(
        *(f"`{name}`" for name in (*names, "row", "a.b")), "tags.k"
    ).collect()
    assert {tuple(row) for row in values} == {("mine",) * (len(names) + 2) + (1,)}
