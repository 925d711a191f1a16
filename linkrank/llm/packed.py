"""Texts of an Arrow batch packed into one byte array, for NumPy work without a loop per text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes worked on at a time.  A longer text is worked on whole, by itself.
SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive texts of at most ``most`` bytes, with the place of the first.

    A null text comes as an empty one.
    """
    first, size, held = 0, 0, []
    for place, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        if held and size + len(data) > most:
            yield first, held
            first, size, held = place, 0, []
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def pack(texts: list[bytes], before: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes with ``before`` in front of each text, and where each text starts and ends."""
    data = np.frombuffer(b"".join(part for text in texts for part in (before, text)), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + len(before))
    return data, ends - lengths, ends


def sums_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each pair."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[ends] - total[starts]
