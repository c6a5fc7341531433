"""Merging sorted runs of byte strings without comparing again what is known to be equal.

Runs travel front-coded: of each string only what differs from the one before it.
The merge is a tournament in a tree of losers. Each loser remembers how many leading bytes
it shares with the string that beat it, and later matches start from there.
"""

from __future__ import annotations

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Number of leading bytes that ``a`` and ``b`` share, at least ``known``."""
    length = min(len(a), len(b))
    differ = int.from_bytes(a[known:length], "big") ^ int.from_bytes(b[known:length], "big")
    return length - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted strings of up to 255 bytes as shared lengths, lengths, and the bytes not shared."""
    shared, rest, before = bytearray(), [], b""
    for s in strings:
        shared.append(common_prefix(before, s))
        rest.append(s[shared[-1]:])
        before = s
    return bytes(shared), bytes(map(len, strings)), b"".join(rest)


def front_decode(shared: bytes, lengths: bytes, rest: bytes):
    """Yields the strings and how many bytes each shares with the one before."""
    at, before = 0, b""
    for common, length in zip(shared, lengths):
        end = at + length - common
        before = before[:common] + rest[at:end]
        at = end
        yield before, common


def merge(runs: list[tuple[bytes, bytes, bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Merge front-coded runs.

    Returns the strings in order, the number of the run that each came from, and how many bytes
    each shares with the one before.
    """
    sources = [front_decode(*run) for run in runs]
    size = 1 << max(0, len(runs) - 1).bit_length()
    # An entry is (string or None at a run's end, bytes shared with the last winner, run).
    end = (None, -1, -1)

    def play(x, y):
        """(winner, loser); both have their shared bytes counted against the same string."""
        if x[0] is None or y[0] is None:
            return (y, x) if x[0] is None else (x, y)
        if x[1] != y[1]:  # what shares more with the last winner comes sooner
            return (x, y) if x[1] > y[1] else (y, x)
        shared = common_prefix(x[0], y[0], x[1])
        a, b = x[0][shared:shared + 1], y[0][shared:shared + 1]
        if a < b or a == b and x[2] < y[2]:
            return x, (y[0], shared, y[2])
        return y, (x[0], shared, x[2])

    entries = [(*next(s, (None, 0)), i) for i, s in enumerate(sources)] + [end] * (size - len(sources))
    losers = [end] * size
    while len(entries) > 1:
        half = len(entries) // 2
        for i in range(half):
            entries[i], losers[half + i] = play(entries[2 * i], entries[2 * i + 1])
        del entries[half:]
    winner = entries[0]

    strings, origin, shared = [], [], []
    while winner[0] is not None:
        string, common, run = winner
        strings.append(string)
        origin.append(run)
        shared.append(common)
        winner = (*next(sources[run], (None, -1)), run)
        node = (size + run) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return strings, np.array(origin, "i8"), np.array(shared, "i8")
