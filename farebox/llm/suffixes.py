"""Suffix arrays, and repeated stretches found on the Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in the order of the suffixes starting there, compared over at least ``depth`` symbols.

    Also returns each position's symbol rank and the symbols in rank order
    (ranks start at 1). Suffixes are sorted by as many symbols as fit a 64-bit
    key, then only those still tied, by twice as many each time.
    """
    values, rank = np.unique(symbols, return_inverse=True)
    rank = rank.astype(np.int64) + 1
    bits = max(1, int(len(values)).bit_length())
    reach = max(1, 63 // bits)
    key, padded = np.zeros(len(symbols), dtype=np.int64), np.append(rank, np.zeros(reach, dtype=np.int64))
    for i in range(reach):
        key = (key << bits) | padded[i : i + len(symbols)]
    order = np.argsort(key)
    ranked = key[order]
    new = np.ones(len(symbols), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    while reach < depth and not new.all():
        group = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        place = np.empty(len(symbols) + 1, dtype=np.int64)
        place[order], place[-1] = group, -1
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        later = place[np.minimum(order[tied] + reach, len(symbols))]
        again = np.argsort(group[tied] * (len(symbols) + 2) + later + 1)
        order[tied] = order[tied][again]
        later, own = later[again], group[tied]
        new[tied[1:]] |= (later[1:] != later[:-1]) | (own[1:] != own[:-1])
        reach *= 2
    return order, rank, values


def repeated_rows(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Rows of a suffix array that share at least ``length`` symbols with the row before.

    ``symbols`` are small integers from 0. Works on the Burrows-Wheeler transform, level by level: the rows that share
    ``k`` symbols form intervals. Extending every interval backward by one
    symbol through the transform gives those of ``k + 1``, so common prefixes
    are settled in increasing order, and the search stops at ``length``.
    """
    rows = np.concatenate([[len(symbols)], order])  # the empty suffix comes first
    before = np.where(rows > 0, symbols[rows - 1] + 1, 0).astype(np.int16)
    after = np.argsort(before, kind="stable").astype(np.int32)  # the row of each row's suffix without its first symbol
    split = np.ones(len(rows), dtype=bool)
    first = before[after]
    split[1:] = first[1:] != first[:-1]
    open_rows = np.flatnonzero(~split)
    upper, lower = after[open_rows - 1], after[open_rows]
    for _ in range(1, length):
        interval = np.cumsum(split, dtype=np.int32)
        same = interval[upper] == interval[lower]
        split[open_rows[~same]] = True
        open_rows, upper, lower = open_rows[same], upper[same], lower[same]
        if not len(open_rows):
            break
    return open_rows - 1


def ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the intervals [low, high), and the interval each comes from."""
    sizes = np.maximum(high - low, 0)
    source = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(source)) - (np.cumsum(sizes) - sizes)[source] + low[source], source
