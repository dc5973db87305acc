"""Exact word counts over slices of an Arrow string column.

Words are numbered with Arrow's hash tables, so equal numbers mean equal words
and no Python string is built for a word that merely repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wayfarer.llm.words import Words

# A-Z become a-z; every other byte stays.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def number_words(words: Words) -> tuple[np.ndarray, pa.Array]:
    """A number per word of the slice, and the lower-cased word behind each number."""
    length = words.ends - words.starts
    at = np.r_[0, np.cumsum(length)]
    # the slice without the bytes between its words
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    edge[words.starts] += 1
    edge[words.ends] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    letters = _LOWER[words.data[inside]]
    found = pa.Array.from_buffers(
        pa.large_string(), len(length), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(letters)])
    coded = found.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.cast(pa.string())


def count_rows(**columns: np.ndarray) -> dict[str, np.ndarray]:
    """The distinct rows of integer columns and, as ``n``, how often each occurs."""
    names = list(columns)
    counted = pa.table(columns).group_by(names, use_threads=False).aggregate([([], "count_all")])
    return {k: counted[k].to_numpy() for k in names} | {"n": counted["count_all"].to_numpy()}
