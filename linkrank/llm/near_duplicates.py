"""Near-duplicate texts by MinHash banding.

Each band is a hash of a few minima of the text's word n-grams, and texts meet where a band is
equal.  All bands have the same length, the longest at which a pair at the least similarity
meets in some band with the wanted probability; it follows from the settings, not from the
data.  Texts that meet are compared by the exact Jaccard similarity of their word n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.embedding_duplicates import with_groups
from linkrank.llm.packed import text_slices
from linkrank.llm.similar_items import link_similar
from linkrank.llm.tables import keyed_documents, original_id, stored
from linkrank.llm.word_hashes import mixed, shingles_of


def band_length(bands: int, longest: int, least: float, recall: float) -> int:
    """Longest band at which a pair of similarity ``least`` meets with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - least**length) ** bands < recall:
        length -= 1
    return length


def band_keys(shingles: np.ndarray, bounds: np.ndarray, bands: int, length: int, seed: int) -> np.ndarray:
    """One key per text and band: a hash of the band's ``length`` minima."""
    random = np.random.default_rng(seed)
    filled = np.flatnonzero(np.diff(bounds))
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(bounds) - 1, bands), np.uint64)
    for band in range(bands):
        total = np.zeros(len(filled), np.uint64)
        for _ in range(length):
            factor, shift = (np.uint32(x) for x in random.integers(1 << 31, size=2))
            turned = (short ^ shift) * (factor * np.uint32(2) + np.uint32(1))
            turned ^= turned >> np.uint32(15)
            turned *= np.uint32(0x2C1B3C6D)
            total = mixed(total + np.minimum.reduceat(turned, bounds[filled]).astype(np.uint64) + np.uint64(1))
        keys[filled, band] = total
    return keys.view(np.int64)


def _jaccard_links(least: float, words: int):
    def similar(payload: list[pa.Scalar]) -> np.ndarray:
        values, bounds = shingles_of([(text.as_py() or "").encode() for text in payload], words)
        sizes = np.diff(bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(values, kind="stable")
        owner, values = owner[order], values[order]
        column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
        shared = np.bincount(column)[column] > 1 if len(values) else np.zeros(0, bool)
        owner, column = owner[shared], column[shared]
        common = np.zeros((len(sizes), len(sizes)))
        start = 0
        while start < len(column):  # some thousand shingles at a time, as a 0/1 matrix
            end = np.searchsorted(column, column[start] + 8192)
            names, place = np.unique(column[start:end], return_inverse=True)
            held = np.zeros((len(sizes), len(names)), np.float32)
            held[owner[start:end], place] = 1
            common += held @ held.T
            start = end
        return (common >= least * (sizes[:, None] + sizes - common) - 1e-9) & (common > 0)

    return similar


def link_documents(
    docs: DataFrame, least: float = 0.8, words: int = 5, bands: int = 16, longest: int = 12, recall: float = 0.99, seed: int = 0,
) -> DataFrame:
    """Each document's near duplicates and its group: ``doc_id, twin, n_links, class_id, kept``.

    Two documents are linked if the sets of their runs of ``words`` words have a Jaccard
    similarity of ``least`` or more; ``n_links`` counts all linked documents, copies included.
    ``class_id`` is the smallest id that links lead to, and ``kept`` says that the document is
    the first of its group, so that one document of each group is kept.

    A text with fewer words counts as one run; null texts and texts without words link with
    nothing.  Different texts under one id, told apart by the text's hash ``twin``, stay
    different documents.  A null id stays null and orders last.  An empty table gives no rows.
    """
    length = band_length(bands, longest, least, recall)
    keyed = keyed_documents(docs)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                shingles, bounds = shingles_of(texts, words)
                keys = band_keys(shingles, bounds, bands, length, seed)
                of_texts = [k.tolist() if n else None for k, n in zip(keys, np.diff(bounds))]
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc", "twin", "same")), pa.array(of_texts, pa.list_(pa.int64()))], ["doc", "twin", "same", "keys"])

    signatures = stored(keyed.withColumn("same", F.md5("text")).mapInArrow(signed, "doc long, twin long, same string, keys array<long>"), "signatures")
    items = (
        signatures.filter("keys is not null")
        .groupBy("same")
        .agg(F.min("doc").alias("item"), F.first("twin").alias("twin"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys"))
    )
    texts = keyed.select(F.col("doc").alias("item"), "twin", F.col("text").alias("payload"))
    links = stored(link_similar(items, texts, _jaccard_links(least, words)), "document-links")
    rows = signatures.select(F.col("doc").alias("id"), "twin", F.when(F.col("keys").isNotNull(), F.col("same")).alias("same"))
    return with_groups(rows, links).select(
        original_id(F.col("id")).alias("doc_id"), "twin", "n_links", original_id(F.col("component")).alias("class_id"), "kept"
    )
