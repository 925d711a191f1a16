"""Removing byte strings that repeat across documents, by merging sorted suffixes.

Suffixes are sampled by content, so that equal windows of bytes hold the same sample.  Each
shard of documents sorts its samples into front-coded runs; the runs of all shards are merged,
and samples that come twice are reported back.  Only windows around these can repeat.  A shard
settles repeats among its own documents and sends the rest, as short stretches of text, to
where the same sample of other shards arrives; there the first occurrence of each window is
found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.decontamination import q_grams
from linkrank.llm.packed import pack
from linkrank.llm.suffix_runs import front_coded, merged
from linkrank.llm.tables import original_id
from linkrank.llm.window_repeats import MARK_ROWS, WINDOW_ROWS, as_table, covered, settle_between_shards, settle_shard, sharded_documents, sliced, split_copies
from linkrank.llm.word_hashes import ODD, mixed, smallest_in_windows, stretch_hashes

# Bytes of a sampled suffix that are sorted.
SAMPLE = 32
RUN_ROWS = "part long, shard long, shared binary, rest binary, twice binary"
KEPT_ROWS = "doc long, n_bytes long, n_removed long, n_spans long, kept binary"


class Windows:
    """All windows within the texts of a slice, each with the sampled suffix it holds."""

    def __init__(self, texts: list[bytes], size: int):
        self.data, self.text_starts, ends = pack(texts, b"")
        counts = np.maximum(ends - self.text_starts - size + 1, 0)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.starts = np.arange(counts.sum()) + np.repeat(self.text_starts - np.cumsum(counts) + counts, counts)
        self.sample = smallest_in_windows(mixed(q_grams(self.data)), size - SAMPLE + 1)[self.starts] if len(self.starts) else self.starts
        self.places = self.sample[np.append(True, np.diff(self.sample) != 0)[: len(self.sample)]]

    def samples(self) -> np.ndarray:
        """The distinct samples' bytes, one row each."""
        return np.lib.stride_tricks.sliding_window_view(self.data, SAMPLE)[self.places] if len(self.places) else np.zeros((0, SAMPLE), np.uint8)


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    kinds = [pa.binary() if kind == "binary" else pa.int64() for _, kind in fields]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(fields), kinds)], names=[name for name, _ in fields])


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{SAMPLE}").ravel()


def _part_of(samples: np.ndarray, parts: int) -> np.ndarray:
    """Where a sample is merged, from its first eight bytes."""
    return (mixed(np.ascontiguousarray(samples[:, :8]).view(np.uint64).ravel() * ODD) % np.uint64(parts)).astype(np.int64)


def remove_repeated_strings(docs: DataFrame, size: int = 100, shard_bytes: int = 4_000_000) -> DataFrame:
    """Bytes that each document keeps: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    A byte is removed if a string of ``size`` bytes that covers it also starts earlier, in a
    document of smaller ``doc_id`` or before in the same one.  Strings are judged on the texts
    as given, in UTF-8, and never cross documents.  ``n_spans`` counts the stretches removed;
    ``kept`` has the other bytes, and may cut a character.  A task works on ``shard_bytes`` of
    text at a time.

    Null and empty texts have no bytes.  A missing ``doc_id`` comes after all others.  Rows
    that share a ``doc_id`` count as documents in the order of a hash of their texts, and a row
    that repeats another whole row gets the same result.  An empty table gives no rows.
    """
    sharded, parts = sharded_documents(docs, shard_bytes)

    def sorted_runs(documents: pa.Table) -> pa.Table:
        new, _ = split_copies(documents)
        found = [Windows(texts, size).samples() for _, texts in sliced(new.column("text"))]
        if not found:
            return as_table(RUN_ROWS, [])
        strings, counts = np.unique(_as_strings(np.concatenate(found)), return_counts=True)
        samples = strings.view(np.uint8).reshape(-1, SAMPLE)
        part, rows = _part_of(samples, parts), []
        for number in np.unique(part).tolist():
            here = part == number
            rows.append((number, documents.column("shard")[0].as_py(), *front_coded(samples[here]), (counts[here] > 1).tobytes()))
        return as_table(RUN_ROWS, rows)

    def recurring_samples(runs: pa.Table) -> pa.Table:
        twice = runs.column("twice").to_pylist()
        found, places = [[] for _ in twice], [0] * len(twice)
        group, value, repeats = [], 0, False
        for shared, string, run in merged(list(zip(runs.column("shared").to_pylist(), runs.column("rest").to_pylist())), SAMPLE):
            if shared < SAMPLE:
                if repeats:
                    for member in group:
                        found[member].append(value)
                group, value, repeats = [run], string, bool(twice[run][places[run]])
            else:
                group.append(run)
                repeats = True
            places[run] += 1
        if repeats:
            for member in group:
                found[member].append(value)
        return pa.table([runs.column("shard"), pa.array([b"".join(v.to_bytes(SAMPLE) for v in f) for f in found], pa.binary())], names=["shard", "samples"])

    def candidate_windows(documents: pa.Table, recurring: pa.Table) -> pa.Table:
        known = np.sort(np.frombuffer(b"".join(recurring.column("samples").to_pylist()), f"S{SAMPLE}"))
        new, _ = split_copies(documents)
        texts, found = new.column("text"), []
        for base, held in sliced(texts) if len(known) else ():
            windows = Windows(held, size)
            samples = _as_strings(windows.samples())
            hit = np.zeros(len(windows.data) + 1, bool)
            hit[windows.places[known[np.minimum(np.searchsorted(known, samples), len(known) - 1)] == samples]] = True
            chosen = hit[windows.sample]
            starts, sample, text = windows.starts[chosen], windows.sample[chosen], windows.text[chosen]
            if len(starts):
                part = _part_of(np.lib.stride_tricks.sliding_window_view(windows.data, SAMPLE)[sample], parts)
                found.append((text + base, starts - windows.text_starts[text], sample, part, *_hashes(windows.data, starts, size)))
        encoded: dict[int, bytes] = {}

        def text_of(row: int, start: int, n: int) -> bytes:
            if row not in encoded:  # rows come in order, so one text is held at a time
                encoded.clear()
                encoded[row] = texts[row].as_py().encode()
            return encoded[row][start : start + n - 1 + size]

        return settle_shard(new, parts, found, text_of)

    def repeated_windows(rows: pa.Table) -> pa.Table:
        def hashes(texts: list[bytes], n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            data, begins, _ = pack(texts, b"")
            return _hashes(data, np.repeat(begins - np.cumsum(n) + n, n) + np.arange(n.sum()), size)

        return settle_between_shards(rows, hashes)

    def kept_bytes(documents: pa.Table, marks: pa.Table) -> pa.Table:
        new, copies = split_copies(documents)
        spans, rows = covered(marks, size), []
        for doc, twin, text in zip(new.column("doc").to_pylist(), new.column("twin").to_pylist(), new.column("text")):
            data, gone = text.as_py().encode(), spans.get((doc, twin), [])
            bounds = [0, *(bound for span in gone for bound in span), len(data)]
            rows.append((doc, len(data), sum(high - low for low, high in gone), len(gone), b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))))
        for doc, text in zip(copies.column("doc").to_pylist(), copies.column("text")):
            data = text.as_py().encode()
            rows.append((doc, len(data), len(data), 1, b"") if len(data) >= size else (doc, len(data), 0, 0, data))
        return as_table(KEPT_ROWS, rows)

    runs = sharded.groupBy("shard").applyInArrow(sorted_runs, RUN_ROWS)
    recurring = runs.groupBy("part").applyInArrow(recurring_samples, "shard long, samples binary")
    windows = sharded.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(candidate_windows, WINDOW_ROWS)
    marks = windows.groupBy("part").applyInArrow(repeated_windows, MARK_ROWS)
    kept = sharded.groupBy("shard").cogroup(marks.groupBy("shard")).applyInArrow(kept_bytes, KEPT_ROWS)
    return kept.select(original_id(F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def _hashes(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the string of ``size`` bytes at each start."""
    return stretch_hashes(data, starts, starts + size, 0), stretch_hashes(data, starts, starts + size, 1)
