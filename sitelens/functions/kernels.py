"""Per-pair string kernels run inside Arrow-batched pandas UDFs.

Spark has no longest-common-subsequence function, so these are the only
Python in the hot path.  They use the bit-parallel LCS-length recurrence
(Allison and Dix 1986; Hyyro 2004): one big-integer step per character of the
second string, whatever the length of the first.

This module imports nothing from the package, so it can be shipped to Python
workers by value.
"""

from __future__ import annotations


def _match_masks(s: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, ch in enumerate(s):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def _lcs_with_masks(masks: dict[str, int], n: int, t: str) -> int:
    full = (1 << n) - 1
    v = full
    get = masks.get
    for ch in t:
        u = v & get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return n - bin(v).count("1")


def lcs_length(a: str | None, b: str | None) -> int:
    """Length of the longest common subsequence of two strings (code points)."""
    if not a or not b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    return _lcs_with_masks(_match_masks(a), len(a), b)


def best_window_lcs(a: str | None, b: str | None) -> int:
    """Largest LCS of the shorter string against each same-length window of the longer.

    With equal lengths the shorter string is ``a`` and there is one window.
    """
    if not a or not b:
        return 0
    s, t = (b, a) if len(b) < len(a) else (a, b)
    n = len(s)
    masks = _match_masks(s)
    best = 0
    for start in range(len(t) - n + 1):
        value = _lcs_with_masks(masks, n, t[start:start + n])
        if value > best:
            best = value
            if best == n:
                break
    return best


# Pairs whose shorter string fits one 64-bit word run in the vectorised kernel.
WORD_BITS = 64
# Pairs processed together by the vectorised kernel, grouped by length.
CHUNK = 4096


def _code_points(strings, width: int, fill: int):
    """(len(strings), width) uint32 array of code points, padded with ``fill``."""
    import numpy as np

    out = np.full((len(strings), width), fill, dtype=np.uint32)
    for row, text in enumerate(strings):
        if text:
            cps = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
            out[row, :len(cps)] = cps
    return out


def _match_table(shorts: list[str], longs: list[str]):
    """Lengths of the first strings, characters of the second ones, each pair's match masks, and the second lengths.

    The first strings have at most 64 characters, so a mask is one uint64.  Characters are
    renumbered for the batch, and the mask of a pair's character is one look-up in a table.
    """
    import numpy as np

    n = np.array([len(x) for x in shorts], dtype=np.int64)
    s = np.frombuffer("".join(shorts).encode("utf-32-le"), dtype=np.uint32)
    t = _code_points(longs, max(map(len, longs)), 0)
    present = np.zeros(max(int(s.max()), int(t.max())) + 1, dtype=bool)
    present[s] = present[t] = True
    renumbered = np.cumsum(present) - 1
    rows = np.repeat(np.arange(len(shorts)), n)
    places = np.arange(len(s)) - np.repeat(np.cumsum(n) - n, n)
    table = np.zeros((len(shorts), int(renumbered[-1]) + 1), dtype=np.uint64)
    np.bitwise_or.at(table, (rows, renumbered[s]), np.left_shift(np.uint64(1), places.astype(np.uint64)))
    return n, renumbered[t], table, np.array([len(y) for y in longs], dtype=np.int64)


def _full_masks(n):
    """One bit for each of ``n`` characters; wrap-around of sums only drops what these masks drop."""
    import numpy as np

    return np.where(n >= WORD_BITS, np.uint64(0xFFFFFFFFFFFFFFFF),
                    np.left_shift(np.uint64(1), np.minimum(n, WORD_BITS - 1).astype(np.uint64)) - np.uint64(1))


def _lcs_word_batch(shorts: list[str], longs: list[str]):
    """LCS lengths of pairs, by the recurrence of :func:`lcs_length` over all pairs at once."""
    import numpy as np

    n, t_ids, table, m = _match_table(shorts, longs)
    full = _full_masks(n)
    v = full.copy()
    pairs = np.arange(len(shorts))
    for j in range(t_ids.shape[1]):
        # A string that has ended matches nothing more, which leaves the state as it is.
        u = v & np.where(j < m, table[pairs, t_ids[:, j]], np.uint64(0))
        v = ((v + u) | (v - u)) & full
    return (n - np.bitwise_count(v).astype(np.int64)).astype(np.int32)


def _best_window_batch(shorts: list[str], longs: list[str]):
    """Largest LCS over all windows of pairs, by the same recurrence over all windows at once."""
    import numpy as np

    n, t_ids, table, m = _match_table(shorts, longs)
    windows = m - n + 1
    first = np.cumsum(windows) - windows
    pair = np.repeat(np.arange(len(shorts)), windows)
    start = np.arange(len(pair)) - first[pair]
    size, full = n[pair], _full_masks(n)[pair]
    v = full.copy()
    masks = np.take_along_axis(table, t_ids, axis=1).ravel()  # of each pair's second string, in its order
    at = pair * t_ids.shape[1] + start
    last = len(masks) - 1
    for j in range(int(n.max())):
        # A window that has ended matches nothing more, which leaves its state as it is.
        u = v & np.where(j < size, masks[np.minimum(at + j, last)], np.uint64(0))
        v = ((v + u) | (v - u)) & full
    return np.maximum.reduceat(size - np.bitwise_count(v).astype(np.int64), first).astype(np.int32)


def _series(a, b, batch, alone, work):
    """``batch`` over the pairs whose shorter string fits one word, ``alone`` for the others; 0 for NULL or empty.

    ``work`` is what a pair adds to its batch, of which one batch takes about ``CHUNK``.
    """
    import numpy as np
    import pandas as pd

    out = np.zeros(len(a), dtype=np.int32)
    small = []
    for i, (x, y) in enumerate(zip(a, b)):
        if not (isinstance(x, str) and isinstance(y, str) and x and y):
            continue
        if len(x) > len(y):
            x, y = y, x
        if len(x) <= WORD_BITS:
            small.append((len(y) // 8, len(x), i, x, y))
        else:
            out[i] = alone(x, y)
    small.sort(key=lambda p: p[:3])  # strings of a batch have similar lengths
    start, total = 0, 0
    for end, (*_, x, y) in enumerate(small, 1):
        total += work(x, y)
        if total >= CHUNK or end == len(small):
            part = small[start:end]
            out[[p[2] for p in part]] = batch([p[3] for p in part], [p[4] for p in part])
            start, total = end, 0
    return pd.Series(out, dtype="int32")


def lcs_series(a, b):
    """LCS lengths of two pandas Series of strings (0 for NULL or empty)."""
    return _series(a, b, _lcs_word_batch, lcs_length, lambda x, y: 1)


def best_window_series(a, b):
    """Largest window LCS of two pandas Series of strings (0 for NULL or empty)."""
    return _series(a, b, _best_window_batch, best_window_lcs, lambda x, y: (len(y) - len(x)) / 4 + 1)
