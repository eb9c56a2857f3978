"""Whole Arrow columns of texts to words, without a Python object for every word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: UTF-8 bytes that belong to words: ASCII letters, in lower case, and digits, and everything outside ASCII.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins, with the end of the last; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return values[ends[0]:ends[-1]], ends - ends[0]


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Number of every word in a row, how many words each text has, and the distinct words behind the numbers."""
    values, ends = text_bytes(texts)
    data = values.tobytes().translate(WORD_BYTES)
    spaced = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))
    lists = pc.ascii_split_whitespace(spaced)
    starts = lists.offsets.to_numpy()
    words = lists.flatten().dictionary_encode()
    numbers, distinct = words.indices.to_numpy(), words.dictionary.cast(pa.large_binary()).to_pylist()
    real = np.ones(len(distinct), bool)  # blanks at the ends of a text leave empty strings
    real[[i for i, w in enumerate(distinct) if not w]] = False
    kept = real[numbers] if len(distinct) else np.empty(0, bool)
    until = np.concatenate([[0], np.cumsum(kept)])
    return numbers[kept], np.diff(until[starts - starts[0]]), distinct
