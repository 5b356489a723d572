"""N-gram models over a small alphabet, stored as dense tables. Symbol 0 terminates a sequence."""

from __future__ import annotations

import numpy as np


def ngram_cells(symbols: np.ndarray, alphabet_size: int, order: int) -> np.ndarray:
    """Return the table index of the n-gram ending at each symbol. Symbol 0 resets the history."""
    indices = symbols.astype(np.int32)
    padded = np.concatenate([np.zeros(order, symbols.dtype), symbols])
    in_sequence = np.ones(len(symbols), bool)
    for lag in range(1, order):
        lagged_symbols = padded[order - lag : -lag]
        in_sequence &= lagged_symbols != 0
        indices += (lagged_symbols * in_sequence).astype(np.int32) * alphabet_size**lag
    return indices


def smooth_ngram_counts(
    counts: np.ndarray, alphabet_size: int, strength: float
) -> np.ndarray:
    """Return the smoothed probability of each n-gram's last symbol given its history.

    Uses Dirichlet smoothing: each history gets ``strength`` pseudocounts, distributed according to
    the next lower-order model, so rare histories back off to it and no probability is 0.
    """
    if len(counts) == 1:
        return np.full(alphabet_size, 1 / alphabet_size)
    lower_order_probs = smooth_ngram_counts(
        counts.reshape(alphabet_size, -1).sum(axis=0), alphabet_size, strength
    )
    smoothed_counts = (
        counts + strength * np.resize(lower_order_probs, len(counts))
    ).reshape(-1, alphabet_size)
    return (smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).ravel()
