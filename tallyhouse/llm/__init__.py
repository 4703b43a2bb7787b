"""Operators that prepare text corpora for training language models.

They read ``doc_id`` and ``text`` from a table of documents, or ``page_id``, ``url`` and ``html``
from a table of pages. Unless documented otherwise:

- null text is treated as empty, and texts are never truncated, regardless of length;
- other columns pass through unchanged, but output columns overwrite input columns of the same name;
- empty input produces an empty result with the usual schema.
"""
