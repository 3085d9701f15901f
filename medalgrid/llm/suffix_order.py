"""Suffix order by doubling: the order by the first k symbols gives that by the first 2k.

The suffix k places further on says how a suffix goes on after its first k symbols,
and its rank is known already. So each step sorts one column of whole numbers, and
log2 of the longest repeat is the number of steps.
"""

from __future__ import annotations

import numpy as np


def suffix_ranks(symbols: np.ndarray, depth: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start places of all suffixes of ``symbols`` (whole numbers from 1 up), smallest first, and each one's rank.

    With a ``depth``, only that many symbols of a suffix count: those that agree in them have one rank.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    depth = min(depth or n, n)
    bits = int(symbols.max()).bit_length()
    known = max(1, min(62 // bits, depth))
    ahead = np.r_[symbols.astype(np.int64), np.zeros(known, dtype=np.int64)]
    keys = ahead[:n].copy()
    for k in range(1, known):
        keys = keys << bits | ahead[k : n + k]
    order, ranks = _rank(keys)
    while known < depth and ranks[order[-1]] < n:
        step = min(known, depth - known)
        order, ranks = _rank(ranks * (n + 1) + np.r_[ranks[step:], np.zeros(step, dtype=np.int64)])
        known += step
    return order, ranks


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start places of all suffixes of ``symbols``, smallest suffix first."""
    return suffix_ranks(symbols)[0]


def _rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys`` and their ranks from 1 up, equal ones for equal keys."""
    order = np.argsort(keys)
    ranked = keys[order]
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(np.r_[True, ranked[1:] != ranked[:-1]])
    return order, ranks
