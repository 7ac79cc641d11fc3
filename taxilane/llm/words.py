"""Words of whole Arrow batches, found in the UTF-8 buffer without a Python string for each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def split_words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Where words start in ``data``, whose rows begin at ``offsets``, and the words as a coded column.

    ``apart`` says for each of the 256 bytes whether it stands between words.
    """
    inside = ~apart[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets] = True
    begins[1:-1] |= ~inside[:-1]
    starts = np.flatnonzero(inside & begins[:-1])
    # The letters of all words, one word right after the other, are an Arrow column.
    letters = np.cumsum(inside)
    bounds = np.append(letters[starts] - 1, letters[-1:] if len(data) else 0).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside]))
    return starts, words.dictionary_encode()
