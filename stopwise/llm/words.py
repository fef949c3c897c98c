"""Words of many texts at once, as numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part have about ``size`` bytes; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        start = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, start + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of all texts in a row, cut at ASCII white space; a null text has none.

    Returns the number of each word among the distinct ones, the distinct words,
    and where the words of each text begin, with the end of the last one.
    """
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = np.where(pc.equal(trimmed, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    words = words.filter(pc.not_equal(words, "")).dictionary_encode()
    return (words.indices.to_numpy(zero_copy_only=False), words.dictionary, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))
