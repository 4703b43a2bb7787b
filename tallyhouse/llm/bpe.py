"""Encode and decode text using a byte-level BPE file from the ``tokenizers`` library.

The library is used only for normalization and pre-tokenization, so Unicode handling matches it.
Token ids come from ``BacktrackingEncoder``, and decoding gathers bytes through an offset table.
"""

import json
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    to_list_array,
    to_binary_array,
    flatten,
    lengths_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.backtracking import BacktrackingEncoder
from tallyhouse.llm.frames import add_columns
from tallyhouse.llm.pretokens import TOKENIZER_CHUNK_BYTES, split_distinct_pretokens
from tallyhouse.llm.words import NEWLINE, SPACE

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 and above.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Code point offset added to a word's last character if the vocabulary has an end-of-word suffix.
_WORD_END_SHIFT = 0x200
_PRETOKEN_CACHE_SIZE = 300_000
# The only supported split pattern besides ByteLevel's own. Both end a word at its last letter.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
# Latin and Cyrillic letters that these normalizers map to letters regardless of context.
_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ſЀ-ҁ]"
_PLAIN_PRETOKEN = re.compile(
    rf"(?:(\n)|( ))?({_PLAIN_LETTER}+)([\x00-\x40\x5B-\x60\x7B-\x7F].*)?", re.S
)
_ID = np.dtype("<u4")


def encode_texts(
    docs: DataFrame, tokenizer_path: str, packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, without truncation, padding or added special tokens.

    The ids are an array or, if ``packed`` is set, a binary value of little-endian 32-bit integers
    that training jobs can memory-map. Special tokens that appear literally in the text map to their
    ids. Null and empty texts yield no tokens. Rows are encoded independently, with no shuffle.
    """
    output_schema = f"token_ids {'BINARY' if packed else 'ARRAY<INT>'}, n_tokens BIGINT"
    encoder = _TextEncoder(tokenizer_path, packed)
    return add_columns(docs, ["text"], output_schema, encoder, TOKENIZER_CHUNK_BYTES)


def decode_tokens(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode array or packed ``token_ids`` into a ``decoded`` column, keeping special tokens.

    A tokenizer with a byte-level decoder restores the encoded text; one without a decoder joins the
    token strings with spaces. Null and unknown ids are skipped, and empty input decodes to ''.
    """
    return add_columns(
        df, ["token_ids"], "decoded STRING", _OffsetTable(tokenizer_path)
    )


def _load_tokenizer_config(path: str) -> dict:
    """Load a tokenizer file, raising ``ValueError`` if it uses unsupported features."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *first_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizer = config["normalizer"] or {"normalizers": []}
    model_options = "dropout", "continuing_subword_prefix", "ignore_merges"
    token_options = "single_word", "lstrip", "rstrip", "normalized"
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, model_options))
        and all(
            step in _NORMALIZERS for step in normalizer.get("normalizers", [normalizer])
        )
        and all(step.get("pattern") == {"Regex": _WORD_SPLIT} for step in first_steps)
        and last_step.get("type") == "ByteLevel"
        and bool(first_steps) != last_step.get("use_regex", True)
        and not last_step["add_prefix_space"]
        and (config["decoder"] or last_step)["type"] == "ByteLevel"
        and all(
            re.fullmatch(r"[<\[]\S*", token["content"])
            and not any(map(token.get, token_options))
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return config


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)


class _TextEncoder:
    """Splits texts before each word's leading whitespace and encodes each distinct pretoken once.

    Most pretokens start with a word of plain letters. The library's output for each such letter is
    precomputed, so only the remainder of those pretokens has to go through the library.
    """

    def __init__(self, path: str, packed: bool):
        config = _load_tokenizer_config(path)
        tokenizer = Tokenizer.from_file(path)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._packed = packed
        self._others: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._leads_word = np.arange(256) > SPACE
        self._leads_word[
            _UNICODE_SPACE_LEAD_BYTES + [text.encode()[0] for text in self._special]
        ] = False

        letters = re.findall(_PLAIN_LETTER, "".join(map(chr, range(0x500))))
        self._plain = {ord(letter): self._split(letter)[0] for letter in letters}
        self._leading_space = self._split(" a")[0].removesuffix("a")

        model = config["model"]
        self._suffix = model["end_of_word_suffix"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._encoder = BacktrackingEncoder(
            {
                self._spell(token): token_id
                for token, token_id in model["vocab"].items()
            },
            ((self._spell(left), self._spell(right)) for left, right in merges),
        )

    def _spell(self, token: str) -> str:
        if self._suffix and token.endswith(self._suffix):
            return _mark_word_end(token.removesuffix(self._suffix))
        return token

    def __call__(self, texts: pa.Array) -> tuple:
        data, offsets = flatten(texts)
        can_start_word = np.append(self._leads_word[data], False)
        can_start_word[offsets] = False
        split_mask = ((data == SPACE) | (data == NEWLINE)) & can_start_word[1:]
        pretokens, indices, row_offsets = split_distinct_pretokens(
            data, offsets, split_mask
        )
        for cache in self._others, self._words:
            if len(cache) > _PRETOKEN_CACHE_SIZE:
                cache.clear()
        encoded = [
            self._encode_piece(pretoken.decode(errors="replace"))
            for pretoken in pretokens.to_pylist()
        ]

        ids, byte_offsets = flatten(pa.array(encoded, pa.large_binary()).take(indices))
        counts = np.diff(byte_offsets[row_offsets]) // _ID.itemsize
        if self._packed:
            return (
                to_binary_array(
                    ids.view(np.uint32).astype(_ID), lengths_to_offsets(counts)
                ),
                counts,
            )
        return to_list_array(ids.view(np.int32), counts), counts

    def _encode_piece(self, pretoken: str) -> bytes:
        if not (match := _PLAIN_PRETOKEN.fullmatch(pretoken)):
            return self._encode_other(pretoken)
        line_break, space, letters, rest = match.groups()
        word = (self._leading_space if space else "") + letters.translate(self._plain)
        ids = self._words.get(word) or self._encode_word(word)
        if line_break:
            ids = self._encode_other(line_break) + ids
        return ids + self._encode_other(rest) if rest else ids

    def _encode_other(self, text: str) -> bytes:
        if (ids := self._others.get(text)) is None:
            parts = self._special_pattern.split(text)
            ids = self._others[text] = b"".join(map(self._encode_part, parts))
        return ids

    def _encode_part(self, part: str) -> bytes:
        if part in self._special:
            return array("I", [self._special[part]]).tobytes()
        words = self._split(part)
        return b"".join(
            self._words.get(word) or self._encode_word(word) for word in words
        )

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _encode_word(self, word: str) -> bytes:
        ids = self._encoder.encode(_mark_word_end(word) if self._suffix else word)
        encoded = self._words[word] = array("I", ids).tobytes()
        return encoded


class _OffsetTable:
    """Decodes token ids using a contiguous buffer of token bytes and a start offset per id."""

    def __init__(self, path: str):
        config = _load_tokenizer_config(path)
        id_to_token = {
            token_id: text for text, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._separator = b"" if config["decoder"] else b" "
        # The last entry is an empty sentinel for out-of-vocabulary ids.
        id_to_bytes = [b""] * (max(id_to_token) + 2)
        for token_id, text in id_to_token.items():
            is_byte_level = config["decoder"] and _CHAR_TO_BYTE.keys() >= set(text)
            token_bytes = (
                bytes(map(_CHAR_TO_BYTE.get, text)) if is_byte_level else text.encode()
            )
            id_to_bytes[token_id] = token_bytes + self._separator
        self._bytes = np.frombuffer(b"".join(id_to_bytes), np.uint8)
        self._lengths = np.array([len(token_bytes) for token_bytes in id_to_bytes])
        self._offsets = lengths_to_offsets(self._lengths)

    def __call__(self, token_ids: pa.Array) -> tuple:
        if pa.types.is_list(token_ids.type):
            ids = token_ids.flatten().fill_null(-1).to_numpy()
            row_offsets = lengths_to_offsets(
                token_ids.value_lengths().fill_null(0).to_numpy()
            )
        else:
            data, offsets = flatten(token_ids)
            ids = data.view(_ID)
            row_offsets = offsets // _ID.itemsize
        unknown_id = len(self._lengths) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)

        lengths = self._lengths[ids]
        text_bytes = self._bytes[concat_ranges(self._offsets[ids], lengths)]
        texts = to_binary_array(
            text_bytes, lengths_to_offsets(lengths)[row_offsets]
        ).to_pylist()
        decoded = [
            text.removesuffix(self._separator).decode(errors="replace")
            for text in texts
        ]
        return (pa.array(decoded, pa.string()),)
