"""Split texts into pre-tokens and deduplicate them, so that each is tokenized only once."""

import os

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import to_binary_array

# Larger chunks contain more repeated pre-tokens, so deduplication saves more work.
TOKENIZER_CHUNK_BYTES = 4 * 1024**2


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def split_distinct_pretokens(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split flattened texts before each byte set in ``split_mask`` and dictionary-encode them.

    Returns the distinct pre-tokens, the dictionary index of each pre-token in the texts, and each
    text's offset into those indices.
    """
    boundaries = np.append(split_mask, True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
