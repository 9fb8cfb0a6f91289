"""Words of whole Arrow text columns as NumPy arrays.

A text column arrives from Spark as one byte buffer with offsets.  Word bounds, word
hashes and window hashes are computed on that buffer directly, so no Python string is
made per word.  Hashes are 64-bit polynomials over random byte values; equal spans have
equal hashes, and different ones differ but for about one pair in 2**64.

Words are runs of bytes of a class.  All separators are ASCII, so a character outside
ASCII is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
BYTE_VALUES = np.random.default_rng(64).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags: true inside the given ranges of byte values, ends included."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Words between blanks: everything but space, tab, line feed, vertical tab, form feed, return.
BETWEEN_BLANKS = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Lower-case words of digits, letters and all characters outside ASCII.
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows of a text column in blocks of about ``limit`` bytes.

    Yields first row, row after the last, the bytes of their texts, and where each text
    starts in them (one more entry for the end).  Null texts are empty.  A text longer
    than the limit is a block of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < rows:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + limit, "right")) - 1)
        yield low, high, data[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low]
        low = high


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of an odd number modulo 2**64; kept for the usual block size."""
    known = _powers.get(base)
    if known is not None and len(known) >= count:
        return known[:count]
    made = np.full(max(count, BLOCK_BYTES + 1), base, dtype=np.uint64)
    made[0] = 1
    made = np.multiply.accumulate(made)
    if len(made) <= 2 * BLOCK_BYTES:
        _powers[base] = made
    return made[:count]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hash of the bytes, from which any span's hash follows."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, the same wherever the span stands."""
    hashes = (prefix[end] - prefix[start]) * powers(BASE_INVERSE, len(prefix))[start]
    return hashes ^ (hashes >> np.uint64(32))


def word_bounds(data: np.ndarray, starts: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes; runs end where their text ends."""
    inside = is_word[data]
    edges = starts[(starts > 0) & (starts < len(data))]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def per_text(positions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many of the ascending positions lie in each text."""
    return np.diff(np.searchsorted(positions, starts))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words, in the order of their starts."""
    count = max(0, len(words) - size + 1)
    hashes = words[:count].copy()
    for step in range(1, size):
        hashes ^= hashes >> np.uint64(29)
        hashes *= MIX
        hashes += words[step:step + count]
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIX
    return hashes ^ (hashes >> np.uint64(29))


def whole_windows(text_of_word: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows whose words all belong to one text."""
    count = max(0, len(text_of_word) - size + 1)
    return np.flatnonzero(text_of_word[:count] == text_of_word[size - 1:size - 1 + count])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z made lower case."""
    return data + ((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) * np.uint8(32)
