"""Texts built from chosen words of other texts, as whole Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def joined(data: np.ndarray, begin: np.ndarray, end: np.ndarray, n_words: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces.

    ``begin`` and ``end`` bound all words in the bytes of the texts; ``n_words`` is each text's
    number of words.
    """
    text = np.repeat(np.arange(len(n_words)), n_words)[kept]
    begin, size = begin[kept], end[kept] - begin[kept]
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    room = size + ~last
    place = np.cumsum(room) - room
    out = np.full(int(room.sum()), 0x20, np.uint8)
    source = np.ones(int(size.sum()), np.int64)
    target = source.copy()
    if len(size):
        # Each word goes on one byte further; at its first byte both places jump.
        heads = np.cumsum(size) - size
        source[heads] = np.diff(begin, prepend=0) - np.concatenate([[0], size[:-1] - 1])
        target[heads] = np.diff(place, prepend=0) - np.concatenate([[0], size[:-1] - 1])
        out[np.cumsum(target)] = data[np.cumsum(source)]
    ends = np.zeros(len(n_words) + 1, np.int64)
    np.cumsum(np.bincount(text, room, len(n_words)).astype(np.int64), out=ends[1:])
    return pa.LargeStringArray.from_buffers(len(n_words), pa.py_buffer(ends), pa.py_buffer(out)).cast(pa.string())
