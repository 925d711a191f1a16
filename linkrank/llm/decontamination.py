"""Finding benchmark passages in documents, also with small edits.

Benchmark texts are cut into overlapping probes.  A copy of a probe of m bytes with at most e
edits shares at least m + 1 - q - q * e of its q-grams with the text, all within e diagonals
(the text's position less the probe's).  Shared q-grams are counted in overlapping bands of
diagonals; bands that reach that bound are aligned with the probe to count the edits.  In a text
that repeats itself many neighbouring bands do, and these are aligned together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.packed import SLICE_BYTES, pack, text_slices
from linkrank.llm.tables import text_hash
from linkrank.llm.word_hashes import ODD

# Letters in lower case, all white space as spaces.
PLAIN = bytes(32 if b in b"\t\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
Q = 8
FILTER_BITS = 20
# Bytes of benchmark text that are broadcast at a time.
BLOCK_BYTES = 8_000_000
# Shared q-grams that are counted at a time.
HITS = 1 << 21


def q_grams(data: np.ndarray) -> np.ndarray:
    """Each run of eight bytes as one number."""
    count = max(0, len(data) - Q + 1)
    grams = np.empty(count, np.uint64)
    for offset in range(min(Q, count)):
        part = grams[offset::Q]
        part[:] = np.frombuffer(data, np.uint64, len(part), offset)
    return grams


@dataclass(frozen=True)
class Probes:
    """Pieces of benchmark texts with an index of their q-grams."""

    items: np.ndarray
    texts: list[bytes]
    edits: np.ndarray
    grams: np.ndarray  # sorted and distinct; those of number i are at bounds[i] to bounds[i + 1]
    bounds: np.ndarray
    probe: np.ndarray
    place: np.ndarray
    filter: np.ndarray


def make_probes(items: list[tuple[int, str]], size: int, step: int, error_rate: float) -> Probes | None:
    """Probes of ``size`` bytes that begin every ``step`` bytes; the last one ends with its text.
    Texts of fewer than two q-grams' length are left out.  Runs of white space count as one space.
    """
    found = []
    for item, text in items:
        data = re.sub(b" +", b" ", (text or "").encode().translate(PLAIN)).strip()
        starts = [*range(0, max(1, len(data) - size), step), max(0, len(data) - size)]
        found += [(item, data[a : a + size]) for a in sorted(set(starts)) if len(data) >= 2 * Q]
    if not found:
        return None
    texts = [text for _, text in found]
    edits = np.array([min(int(len(t) * error_rate), (len(t) - Q) // Q) for t in texts])
    grams = [q_grams(np.frombuffer(t, np.uint8)) for t in texts]
    probe, place, grams = np.repeat(np.arange(len(texts)), list(map(len, grams))), np.concatenate([np.arange(len(g)) for g in grams]), np.concatenate(grams)
    order = np.argsort(grams, kind="stable")
    distinct, first = np.unique(grams[order], return_index=True)
    present = np.zeros(1 << FILTER_BITS, bool)
    present[distinct * ODD >> np.uint64(64 - FILTER_BITS)] = True
    return Probes(np.array([item for item, _ in found]), texts, edits, distinct, np.append(first, len(grams)), probe[order], place[order], present)


def fewest_edits(probe: bytes, text: bytes, band: int) -> tuple[int, int]:
    """Edits that turn ``probe`` into some stretch of ``text``, and where that ends.

    ``text`` starts where the probe would at the band's lowest diagonal, and the alignment
    keeps within ``band`` diagonals.
    """
    if (at := text.find(probe)) >= 0:
        return 0, at + len(probe)
    letters = np.frombuffer(text.ljust(len(probe) + band, b"\0"), np.uint8)
    steps = np.arange(band)
    costs = np.zeros(band, int)
    for row, letter in enumerate(probe):
        costs = np.minimum(costs + (letters[row : row + band] != letter), np.append(costs[1:], len(probe)) + 1)
        costs = np.minimum.accumulate(costs - steps) + steps
    return int(costs.min()), int(costs.argmin()) + len(probe)


def _shared_grams(grams: np.ndarray, probes: Probes, width: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probes and bands of diagonals in which they share q-grams with the text, and how many.

    Bands of twice ``width`` diagonals begin every ``width``.  A diagonal counts from a probe's
    length before the text, so it is never negative.
    """
    at = np.flatnonzero(probes.filter[grams * ODD >> np.uint64(64 - FILTER_BITS)])
    number = np.minimum(np.searchsorted(probes.grams, grams[at]), len(probes.grams) - 1)
    exact = probes.grams[number] == grams[at]
    at, first = at[exact], probes.bounds[number[exact]]
    counts = probes.bounds[number[exact] + 1] - first
    cuts = np.searchsorted(np.cumsum(counts), np.arange(HITS, counts.sum() + 1, HITS)) + 1
    bands = len(grams) + longest + 1
    regions, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for low, high in zip([0, *cuts], [*cuts, len(at)]):
        few = counts[low:high]
        hit = np.repeat(first[low:high] - np.cumsum(few) + few, few) + np.arange(few.sum())
        region = probes.probe[hit] * bands + (np.repeat(at[low:high], few) - probes.place[hit] + longest) // width
        new, more = np.unique(np.concatenate([region, region - 1]), return_counts=True)
        regions, where = np.unique(np.concatenate([regions, new]), return_inverse=True)
        shared = np.bincount(where, np.concatenate([shared, more]), len(regions)).astype(np.int64)
    probe, band = np.divmod(regions, bands)
    return probe, band, shared


def _held_probes(data: np.ndarray, probes: Probes) -> Iterator[tuple[int, int, int, int]]:
    """Probe, start, end and edits of each region of ``data`` that holds a probe.

    Of neighbouring regions that may hold one probe, the place of fewest edits is given.
    """
    width, longest = int(probes.edits.max()) + 1, max(map(len, probes.texts))
    probe, band, shared = _shared_grams(q_grams(data), probes, width, longest)
    sizes = np.fromiter(map(len, probes.texts), int, len(probes.texts))
    enough = shared >= np.maximum(1, sizes + 1 - Q - Q * probes.edits)[probe]
    probe, band = probe[enough], band[enough]
    new = np.ones(len(probe), bool)
    new[1:] = (np.diff(probe) != 0) | (np.diff(band) != 1)
    firsts = np.flatnonzero(new)
    lengths = np.diff(np.append(firsts, len(probe)))
    for which, low, bands in zip(probe[firsts].tolist(), (band[firsts] * width - longest).tolist(), lengths.tolist()):
        low, size, across = max(0, low - width), int(sizes[which]), (bands + 3) * width
        edits, end = fewest_edits(probes.texts[which], data[low : low + size + across].tobytes(), across)
        if edits <= probes.edits[which]:
            yield which, max(0, low + end - size), min(low + end, len(data)), edits


def _matches(texts: list[bytes], probes: Probes) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, probe, start and end in the text, and edits, of the probes that the texts hold.

    A long text is searched in overlapping windows.
    """
    packed, starts, ends = pack([text.translate(PLAIN) for text in texts], b"\0" * Q)
    place = np.flatnonzero(np.concatenate([[True], (packed[1:] != 32) | (packed[:-1] != 32)]))
    data, overlap = packed[place], 2 * max(map(len, probes.texts))
    for window in range(0, max(1, len(data) - overlap), SLICE_BYTES):
        for probe, start, end, edits in _held_probes(data[window : window + SLICE_BYTES + overlap], probes):
            first, last = int(place[window + start]), int(place[window + end - 1])
            text = int(np.searchsorted(ends, last, "right"))
            yield text, probe, max(0, first - int(starts[text])), last + 1 - int(starts[text]), edits


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, probe_bytes: int = 64, error_rate: float = 0.08, shortest: int = 96) -> DataFrame:
    """Benchmark items of which documents hold a passage: ``doc_id, twin, item_id, start, end, edits``.

    One row per document and item (``twin``, the text's hash, tells documents of one id apart), with the bytes from the first to the last probe found and
    the most edits of a probe.  Case and the kind and length of white space are ignored.
    Documents without any passage have no row.

    A verbatim passage of ``shortest`` bytes or more (a run of white space counts as one) is always found, wherever in its item it
    starts, as is a whole item of any length from 16 bytes.  Shorter passages are found if they
    hold one of the probes of ``probe_bytes``, which may not be longer than ``shortest``.

    The benchmark is worked on in blocks of bounded size, each broadcast and compared with all
    documents.  Null and empty texts on either side, and items of fewer than 16 bytes, match
    nothing.  Repeated rows give one result; a null id stays null; an empty table gives no rows.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    schema = "doc_id long, twin long, item_id long, start long, end long, edits long"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash(F.col("text")).alias("twin"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        probes = make_probes([tuple(row) for row in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()], probe_bytes, shortest - probe_bytes + 1, error_rate)
        if probes is not None:
            found = found.union(texts.mapInArrow(_searcher(docs.sparkSession.sparkContext.broadcast(probes)), schema))
    return found.groupBy("doc_id", "twin", "item_id").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("edits").alias("edits"))


def _searcher(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, twins = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, texts in text_slices(batch.column(2)):
                found = [(ids[first + text], twins[first + text], shared.value.items[probe], start, end, edits) for text, probe, start, end, edits in _matches(texts, shared.value)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], ["doc_id", "twin", "item_id", "start", "end", "edits"])

    return search
