"""Split text into words: runs of ASCII alphanumerics and non-ASCII characters, A-Z lowercased."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import flatten

# Java checks character class ranges in order, so the most common characters come first.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
SPACE, NEWLINE = b" \n"
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_CASE_FOLD_TABLE = np.where(
    IS_WORD_BYTE, np.frombuffer(bytes(range(256)).lower(), np.uint8), SPACE
)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column) -> Column:
    # lower() is far cheaper than translate(), but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(ascii_lower(text))
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


class WordBuffer:
    """Stores the words of a batch of texts in one byte array, delimited by single spaces.

    A newline follows each text so that n-grams cannot span two texts.
    Text ``i`` contains the words from ``offsets[i]`` up to, but excluding, ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = flatten(texts)
        separators = np.tile([SPACE, NEWLINE, SPACE], len(offsets))
        normalized = np.insert(
            _CASE_FOLD_TABLE.take(data), np.repeat(offsets, 3), separators
        )
        non_space = normalized != SPACE
        self.data = normalized[1:][non_space[1:] | non_space[:-1]]

        spaces = np.flatnonzero(self.data == SPACE)
        starts = spaces[:-1] + 1
        lengths = np.diff(spaces) - 1
        is_word = self.data[starts] != NEWLINE
        self.starts = starts[is_word]
        self.lengths = lengths[is_word]
        self.offsets = np.append(0, np.flatnonzero(~is_word) - np.arange(len(texts)))
