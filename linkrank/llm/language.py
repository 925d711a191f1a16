"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to three bytes, with the counts of the bytes
that followed.  A byte is coded under the longest context that was seen; a byte that never
followed it costs an escape and is coded under the next shorter context, at last as one of
256.  The language with the shortest code for the whole text wins.  Counts stay as learned,
so the code length is a sum over the text's distinct four-byte strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.packed import pack, sums_between, text_slices

ORDER = 3
BEFORE = b"\n" * ORDER
UNKNOWN = "und"


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the three bytes before it, as one number; none for the first three."""
    wide = data.astype(np.uint32)
    return wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]


class ContextTree:
    """Frozen byte statistics of one language."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []  # from the longest context: its strings, their counts; contexts, totals, distinct bytes
        for length in range(ORDER, -1, -1):
            keys, place = np.unique(grams & np.uint32(256 ** (length + 1) - 1), return_inverse=True)
            seen = np.bincount(place, counts)
            contexts, parent = np.unique(keys >> np.uint32(8), return_inverse=True)
            self.levels.append((keys, seen, contexts, np.bincount(parent, seen), np.bincount(parent).astype(float)))

    def code_bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that coding the last byte of each string takes after the bytes before it."""
        bits, waiting = np.zeros(len(grams)), np.ones(len(grams), bool)
        for length, (keys, seen, contexts, totals, distinct) in zip(range(ORDER, -1, -1), self.levels):
            part = grams & np.uint32(256 ** (length + 1) - 1)
            at = np.minimum(np.searchsorted(contexts, part >> np.uint32(8)), len(contexts) - 1)
            known = waiting & (contexts[at] == part >> np.uint32(8))
            found = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
            hit = known & (keys[found] == part)
            bits += np.where(hit, -np.log2(seen[found] / (totals[at] + distinct[at])), 0.0)
            bits += np.where(known & ~hit, -np.log2(distinct[at] / (totals[at] + distinct[at])), 0.0)
            waiting &= ~hit
        return bits + 8.0 * waiting


def learn_languages(labelled: DataFrame, max_documents: int = 20_000) -> dict[str, ContextTree]:
    """Context trees by language, from ``text`` and ``lang`` of at most about ``max_documents``
    rows of each language, which bounds the model at any table size.

    Rows are chosen by a hash of the text.  The text of lowest hash is always among them, so
    every language with labelled text is learned, however rare it is.
    """
    usable = labelled.filter("text != '' and lang is not null").select("text", "lang", F.xxhash64("text").alias("turn"))
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("size"), F.min("turn").alias("lowest"))
    chosen = (F.pmod("turn", "size") < max_documents) | (F.col("turn") == F.col("lowest"))
    sample = usable.join(F.broadcast(sizes), "lang").filter(chosen).select("text", "lang")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for first, texts in text_slices(batch.column(0)):
                for lang in dict.fromkeys(langs[first : first + len(texts)]):
                    data, starts, ends = pack([t for t, l in zip(texts, langs[first:]) if l == lang], BEFORE)
                    of_text = np.repeat(np.tile([False, True], len(starts)), np.stack([np.full(len(starts), ORDER), ends - starts], 1).ravel())
                    grams, counts = np.unique(_grams(data)[of_text[ORDER:]], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    found: pd.DataFrame = sample.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return {lang: ContextTree(rows["gram"].to_numpy(np.uint32), rows["n"].to_numpy(float)) for lang, rows in sorted(found.groupby("lang"))}


def identify_languages(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """Most likely language of each document: ``doc_id, lang_pred, score``.

    ``score`` is the language's probability if all were equally likely before.  A null or
    empty text, a text without letters, or an empty model gives ``und`` with score 0.
    Repeated rows are judged again; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value, UNKNOWN], dtype=object)
        for batch in batches:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for _, texts in text_slices(batch.column(1)):
                data, starts, ends = pack(texts, BEFORE)
                grams, place = np.unique(_grams(data), return_inverse=True)
                bits = np.stack([sums_between(tree.code_bits(grams)[place], starts - ORDER, ends - ORDER) for tree in shared.value.values()] or [np.zeros(len(texts))])
                best.append(bits.argmin(0))
                score.append(1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0))
            lettered = np.array(batch.column(2).to_pylist(), bool) & (len(names) > 1)
            lang = names[np.where(lettered, np.concatenate(best), len(names) - 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(np.where(lettered, np.concatenate(score), 0.0))], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lettered.alias("lettered")).mapInArrow(judged, "doc_id long, lang_pred string, score double")
