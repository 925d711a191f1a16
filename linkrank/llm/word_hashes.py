"""Hashes of words and word sequences for many texts at once."""

from __future__ import annotations

from functools import cache

import numpy as np

from linkrank.llm.packed import SPACES, pack

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


@cache
def _tables(seed: int) -> tuple[np.ndarray, np.uint64, np.uint64]:
    """A random number for each byte value, a random odd base, and its inverse modulo 2 ** 64."""
    random = np.random.default_rng(seed)
    base = int(random.integers(1 << 62)) * 2 + 1
    return random.integers(1, 1 << 63, 256, np.uint64), np.uint64(base), np.uint64(pow(base, -1, 1 << 64))


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A hash of each ``data[start:end]``, from differences of one running sum."""
    numbers, base, inverse = _tables(seed)
    powers = np.cumprod(np.full(len(data) + 1, base))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers[data] * powers[:-1])])
    unshift = np.cumprod(np.full(len(data) + 1, inverse))
    return mixed((total[ends] - total[starts]) * unshift[starts])


def words_of(texts: list[bytes], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the bounds of each text's words: text ``i`` has those from
    ``bounds[i]`` to ``bounds[i + 1]``.
    """
    data, text_starts, _ = pack(texts, b" ")
    space = np.concatenate([SPACES[data], [True]])
    starts = np.flatnonzero(space[:-2] & ~space[1:-1]) + 1 if len(data) > 1 else np.zeros(0, np.int64)
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return stretch_hashes(data, starts, ends, seed), np.append(np.searchsorted(starts, text_starts), len(starts))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, also of runs across texts."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for offset in range(length):
        total = total * ODD + words[offset : offset + count]
    return mixed(total)


def shingles_of(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of ``length`` words of each text, and their bounds.

    A text with fewer words has one run of them all; one without words has none.
    """
    words, bounds = words_of(texts)
    sizes = np.diff(bounds)
    runs = sequence_hashes(words, length)
    whole = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
    first = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(np.maximum(sizes - length + 1, 0))[:-1]]), np.maximum(sizes - length + 1, 0))
    values = runs[np.arange(len(whole)) + first]
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    of_short = np.array([sequence_hashes(words[bounds[i] : bounds[i + 1]], sizes[i])[0] for i in short], np.uint64)
    owner, values = np.concatenate([whole, short]), np.concatenate([values, of_short])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` consecutive values, the first of equal ones.

    Values are compared by their upper 32 bits, so that equal windows choose alike wherever
    they stand.
    """
    low = np.uint64(0xFFFFFFFF)
    marked = values & ~low | np.arange(len(values), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        marked, span = np.minimum(marked[:-span], marked[span:]), 2 * span
    if span < width:
        marked = np.minimum(marked[: max(0, len(marked) - width + span)], marked[width - span :])
    return (marked & low).astype(np.int64)
