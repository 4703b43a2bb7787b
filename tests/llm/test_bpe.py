import hashlib
import json
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.backtracking import BacktrackingEncoder
from tallyhouse.llm.pretokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    read_stored_columns,
    with_clashing_columns,
)
from tests.support import get_physical_plan, rows

TOKENIZER_FILES = [queries.BPE_TOKENIZER, "byte_bpe_50k.json"]
# Text fragments whose boundaries are error-prone for normalization and pre-tokenization.
FRAGMENTS = [
    *"aAsSeéÉßİıſΣςЖж×ª1²'.,<|_ \n\t\r\x00\x1c\x85\xa0 　̸́薬😀",
    *[
        "the",
        "'s",
        "'ll",
        " ",
        " ",
        "\n",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def text_encoder(name):
    return bpe._TextEncoder(resolve_tokenizer_path(name), packed=False)


def round_trip(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return ids, library(name).decode(ids, skip_special_tokens=False)


def merge_by_rank(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(p), i)
        for i, p in enumerate(zip(tokens, tokens[1:]))
        if p in merges
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12),
    st.text("ab"),
)
def test_backtracking_matches_merge_by_rank(merge_indices, word):
    vocab, merges = ["a", "b"], []
    for left, right in merge_indices:
        pair = vocab[left % len(vocab)], vocab[right % len(vocab)]
        if "".join(pair) not in vocab:
            vocab.append("".join(pair))
            merges.append(pair)
    encoder = BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    assert [vocab[token_id] for token_id in encoder.encode(word)] == merge_by_rank(
        word, merges
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(st.randoms(use_true_random=True))
def test_splitting_texts_preserves_token_ids(name, rng):
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(30)]
    ids, _ = text_encoder(name)(pa.array(texts))
    assert ids.to_pylist() == [round_trip(name, text)[0] for text in texts]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(TOKENIZER_FILES[0])).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe._TextEncoder(str(tmp_path / "other.json"), packed=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_and_long_texts_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "".join(FRAGMENTS),
        "ab" * 50_000,
        generate_text(1, 20_000),
    ]
    path = resolve_tokenizer_path(name)
    decoded_df = bpe.decode_tokens(
        bpe.encode_texts(make_documents_df(spark, texts).coalesce(1), path), path
    )
    expected = [round_trip(name, text) for text in texts]
    assert rows(decoded_df, "doc_id", "n_tokens", "token_ids", "decoded") == [
        (doc_id, len(ids), ids, text) for doc_id, (ids, text) in enumerate(expected)
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_sample_digests_match_reference_tokenizer(spark, sample_dir):
    def compute_digests(text):
        ids, decoded = round_trip(queries.BPE_TOKENIZER, text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    texts = read_stored_columns(sample_dir, "documents", "doc_id", "text")
    expected = sorted((doc_id, *compute_digests(text)) for doc_id, text in texts)
    assert rows(queries.bpe_round_trip(spark, sample_dir)) == expected


def test_handles_null_and_unknown_ids_clashing_columns_and_empty_input(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    ids_df = spark.sql(
        "VALUES (array(64, NULL, -1, 99999, 65)), (NULL), (array()) AS t(token_ids)"
    )
    assert rows(bpe.decode_tokens(ids_df, path), "decoded") == [("",), ("",), ("ab",)]

    docs_df = make_documents_df(spark, [(None, "a"), (None, "a")]).coalesce(1)
    encoded_df = bpe.encode_texts(
        with_clashing_columns(docs_df, "N_Tokens", "out0"), path
    ).cache()
    assert rows(encoded_df, "doc_id", "token_ids", "n_tokens") == [(None, [64], 1)] * 2
    assert_columns_preserved(encoded_df, "out0")
    assert (
        rows(
            bpe.decode_tokens(
                bpe.encode_texts(make_documents_df(spark, []), path), path
            )
        )
        == []
    )
