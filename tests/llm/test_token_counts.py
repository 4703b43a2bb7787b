import math

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tallyhouse.llm import queries
from tallyhouse.llm.pretokens import resolve_tokenizer_path
from tallyhouse.llm.token_counts import (
    SCORE_UNIT,
    UNKNOWN_PENALTY,
    UnigramScorer,
    build_trie,
    count_tokens,
    piece_scores,
    token_totals,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    read_stored_columns,
    with_clashing_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def scores(model_path):
    return piece_scores(SentencePieceProcessor(model_file=model_path))


def viterbi(text, scores):
    """Return the token count and log probability of the best segmentation.

    Searches the whole text without pre-tokenization or a trie.
    """
    costs = {piece: round(-score / SCORE_UNIT) for piece, score in scores.items()}
    unknown_cost = max(costs.values()) + UNKNOWN_PENALTY / SCORE_UNIT
    text, best = f" {text}" if text else "", [(0, 0)]
    for end, char in enumerate(text, 1):
        starts = [
            start for start in range(max(end - 20, 0), end) if text[start:end] in costs
        ]
        candidates = [
            (best[start][0] + costs[text[start:end]], best[start][1] + 1)
            for start in starts
        ]
        if char not in costs:
            candidates.append(
                (best[-1][0] + unknown_cost, best[-1][1] + len(char.encode()))
            )
        best.append(min(candidates))
    return best[-1][1], -best[-1][0] * SCORE_UNIT


def test_piece_probabilities_sum_to_one(scores):
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)


def test_shared_prefixes_are_scored_once_and_ties_prefer_fewer_tokens():
    trie = build_trie(pa.array(["abab", "aba", "abbb", "abé"]))
    assert (trie.characters, trie.depths.tolist()) == ("ababbbé", [1, 2, 3, 4, 3, 4, 3])
    scorer = UnigramScorer({"a": -1, "b": -1, "ab": -2, "bb": -3}, byte_fallback=False)
    assert scorer.at_terminals(trie)[0].tolist() == [2, 2, 3, 2]


@pytest.mark.parametrize("trie_bytes", [1_000_000, 1])
def test_counts_match_reference_viterbi(spark, model_path, scores, trie_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two   spaces ",
        "\U0001d11e clef",
        generate_text(1, 3000),
        "ab" * 20_000,
        "One",
    ]
    counts_df = count_tokens(
        make_documents_df(spark, texts).coalesce(1), model_path, trie_bytes
    )
    assert rows(counts_df, "doc_id", "n_tokens", "log_probability") == [
        (doc_id, *viterbi(text, scores)) for doc_id, text in enumerate(texts)
    ]


def test_sample_counts_match_unigram_tokenizer(spark, sample_dir, scores):
    pieces = [
        ("<unk>", 0),
        *((f"<0x{byte:02X}>", 0) for byte in range(256)),
        *scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    assert rows(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens"
    ) == sorted(
        (doc_id, len(tokenizer.encode(f" {text}")))
        for doc_id, text in read_stored_columns(
            sample_dir, "documents", "doc_id", "text"
        )
    )


def test_totals_with_clashing_columns_and_empty_input(spark, model_path):
    docs_df = make_documents_df(
        spark, [(None, "the"), (None, "the"), (1, None)]
    ).coalesce(1)
    counts_df = count_tokens(
        with_clashing_columns(docs_df, "N_TOKENS", "in0"), model_path
    ).cache()
    assert rows(token_totals(counts_df, "doc_id")) == [(1, 1, 0), (None, 2, 2)]
    assert_columns_preserved(counts_df, "in0")
    assert rows(
        token_totals(count_tokens(make_documents_df(spark, []), model_path))
    ) == [(0, 0)]
