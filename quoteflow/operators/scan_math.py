"""Vectorized scans of the indicator recurrences.

Every indicator family is a first-order recurrence of one of two kinds:

* affine: ``x[k] = A[k] * x[k-1] + B[k]`` (averages and the split scale);
* max-affine: ``x[k] = max(alpha[k], beta[k] + gamma[k] * x[k-1])`` with
  ``gamma >= 0`` (envelopes and jumps; min-forms are run on negated values).

Both kinds are closed under composition.  The rows are cut into blocks of about equal
length, and all blocks are walked side by side, one row of each at a time, composing the maps
of the rows so far.  The blocks' last maps then give every block's start, and one more pass
applies the maps to it.  The work grows with the number of rows, and no Python loop visits
every row.  A symbol's first row (or its stored state) is a
*reset* map that ignores its input (``A = 0`` or ``gamma = 0``), so one
scan over many symbols never leaks state from one symbol to the next.
Results agree with the row-by-row recurrence to a few units in the last
place; only the association of the sums differs.
"""

from __future__ import annotations

import numpy as np

# Rows of a block at most.  A product of this many decays, each at least 1/2, isn't 0.
_BLOCK = 256


def _in_blocks(values: np.ndarray, length: int, fill: float) -> np.ndarray:
    """Rows as (row in block, block, ...), filled up at the end."""
    blocks = -(-len(values) // length)
    whole = np.full((blocks * length, *values.shape[1:]), fill)
    whole[:len(values)] = values
    return np.ascontiguousarray(whole.reshape(blocks, length, *values.shape[1:]).swapaxes(0, 1))


def _in_rows(blocks: np.ndarray, count: int) -> np.ndarray:
    return blocks.swapaxes(0, 1).reshape(-1, *blocks.shape[2:])[:count]


def _block_length(count: int) -> int:
    return min(_BLOCK, max(1, int(count ** 0.5)))


def affine_scan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Values of ``x[k] = a[k] * x[k-1] + b[k]`` along axis 0, from x[-1] = 0."""
    length = _block_length(len(a))
    times, plus = _in_blocks(a, length, 1.0), _in_blocks(b, length, 0.0)
    for i in range(1, length):
        plus[i] += times[i] * plus[i - 1]
        times[i] *= times[i - 1]
    start = np.zeros(plus.shape[1:])
    for block in range(1, start.shape[0]):
        start[block] = times[-1, block - 1] * start[block - 1] + plus[-1, block - 1]
    return _in_rows(times * start + plus, len(a))


def max_affine_scan(alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray) -> np.ndarray:
    """Values of ``x[k] = max(alpha[k], beta[k] + gamma[k] * x[k-1])`` along axis 0.

    The first row must be a reset (``gamma == 0``); ``beta`` of a reset is
    ``-inf``.
    """
    length = _block_length(len(alpha))
    least, plus, times = _in_blocks(alpha, length, -np.inf), _in_blocks(beta, length, 0.0), _in_blocks(gamma, length, 1.0)
    with np.errstate(invalid="ignore", over="ignore"):
        for i in range(1, length):
            # A reset ignores what comes before, also where that is infinite.
            reached = np.where(times[i] != 0, plus[i] + times[i] * least[i - 1], -np.inf)
            plus[i] = np.where(times[i] != 0, plus[i] + times[i] * plus[i - 1], -np.inf)
            np.maximum(least[i], reached, out=least[i])
            times[i] *= times[i - 1]
        start = np.full(least.shape[1:], -np.inf)
        for block in range(1, start.shape[0]):
            before = np.where(times[-1, block - 1] != 0, plus[-1, block - 1] + times[-1, block - 1] * start[block - 1], -np.inf)
            start[block] = np.maximum(least[-1, block - 1], before)
        return _in_rows(np.maximum(least, np.where(times != 0, plus + times * start, -np.inf)), len(alpha))
