"""Sorted runs of equally long byte strings: front coding, and merging by a loser tree.

In a front-coded run each string is held as the length of the prefix it shares with the one
before, and the bytes after it.  While runs are merged, every waiting string knows how much it
shares with the last one put out.  Of two strings the one that shares more comes first; only
if both share equally much are bytes compared, and only those beyond.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_coded(strings: np.ndarray) -> tuple[bytes, bytes]:
    """Shared lengths and remaining bytes of sorted distinct strings, one per row of bytes."""
    shared = np.zeros(len(strings), np.uint8)
    shared[1:] = (strings[1:] != strings[:-1]).argmax(1)
    return shared.tobytes(), strings[np.arange(strings.shape[1]) >= shared[:, None]].tobytes()


def decoded(shared: bytes, rest: bytes, size: int) -> Iterator[tuple[int, int]]:
    """Shared length and value, as a big-endian number, of each string of a run."""
    value = at = 0
    for length in shared:
        bits, after = 8 * (size - length), at + size - length
        value = value >> bits << bits | int.from_bytes(rest[at:after])
        at = after
        yield length, value


def merged(runs: list[tuple[bytes, bytes]], size: int) -> Iterator[tuple[int, int, int]]:
    """All strings of the runs in order: shared length with the one before, value, and run."""
    count = len(runs)
    waiting = [decoded(*run, size) for run in runs]
    heads = [next(run, (-1, 0)) for run in waiting]
    shared, values = [head[0] for head in heads], [head[1] for head in heads]
    losers = [-1] * count

    def settle(node: int, winner: int) -> int:
        """Let ``winner`` rise from ``node``, leaving the loser at each; returns who arrives."""
        while node:
            other = losers[node]
            if other < 0:  # the tree is being filled: wait here for an opponent
                losers[node] = winner
                return -1
            mine, its = shared[winner], shared[other]
            if mine == its and 0 <= mine < size:
                one, two = values[winner], values[other]
                common = size - ((one ^ two).bit_length() + 7 >> 3)
                if two < one:
                    shared[winner], losers[node], winner = common, winner, other
                else:
                    shared[other] = common
            elif its > mine:
                losers[node], winner = winner, other
            node >>= 1
        return winner

    top = -1
    for run in range(count):
        arrived = settle((run + count) >> 1, run)
        top = arrived if arrived >= 0 else top
    while top >= 0 and shared[top] >= 0:
        yield shared[top], values[top], top
        shared[top], values[top] = next(waiting[top], (-1, 0))
        top = settle((top + count) >> 1, top)
