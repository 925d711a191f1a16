"""Removing passages that repeat across documents, located by Aho-Corasick automata.

Passages are compared in windows of consecutive words.  Short phrases, chosen by content so
that equal windows hold the same one, are counted over all documents.  Those that come more
than once are compiled into one automaton per shard of documents, which finds every place
where they occur in the shard's documents.  Only windows around these places can repeat;
their first occurrence over all documents decides which words go.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import original_id
from linkrank.llm.window_repeats import MARK_ROWS, WINDOW_ROWS, as_table, covered, settle_between_shards, settle_shard, sharded_documents, sliced, split_copies
from linkrank.llm.word_hashes import mixed, sequence_hashes, smallest_in_windows, words_of

# Words of a phrase.
PHRASE = 6
# Words are written as one character each, out of the code points above the basic plane.
FIRST_LETTER, LETTERS = 0x10000, 0x100000
KEPT_ROWS = "doc long, n_words long, n_removed long, kept string"


class WordWindows:
    """All windows of ``size`` words within the texts of a slice, and the phrase each holds."""

    def __init__(self, texts: list[bytes], size: int):
        self.words, self.bounds = words_of(texts)
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.starts = np.arange(counts.sum()) + np.repeat(self.bounds[:-1] - np.cumsum(counts) + counts, counts)
        self.letters = (self.words >> np.uint64(44)).astype("<u4") % np.uint32(LETTERS) + np.uint32(FIRST_LETTER)
        order = sequence_hashes(self.letters.astype(np.uint64), PHRASE)
        self.phrase = smallest_in_windows(order, size - PHRASE + 1)[self.starts] if len(self.starts) else self.starts

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """The phrases held, as strings of one character per word, and the text of each."""
        new = np.append(True, (np.diff(self.phrase) != 0) | (np.diff(self.text) != 0))[: len(self.phrase)]
        places = self.phrase[new]
        if not len(places):
            return np.zeros(0, f"<U{PHRASE}"), places
        windows = np.lib.stride_tricks.sliding_window_view(self.letters, PHRASE)[places]
        return np.ascontiguousarray(windows).view(f"<U{PHRASE}").ravel(), self.text[new]


def _hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of the ``size`` words at each start."""
    return sequence_hashes(words, size)[starts], sequence_hashes(mixed(~words), size)[starts]


def remove_repeated_passages(docs: DataFrame, window: int = 20, shard_bytes: int = 4_000_000) -> DataFrame:
    """Words that each document keeps: ``doc_id, n_words, n_removed, kept``.

    A word is removed if a run of ``window`` words that covers it also starts earlier, in a
    document of smaller ``doc_id`` or before in the same one.  Runs are judged on the texts as
    given.  ``kept`` joins the other words by single spaces.  A task works on ``shard_bytes``
    of text at a time.

    Null and empty texts have no words.  A missing ``doc_id`` comes after all others.  Rows
    that share a ``doc_id`` count as documents in the order of a hash of their texts, and a row
    that repeats another whole row gets the same result.  An empty table gives no rows.
    """
    sharded, parts = sharded_documents(docs, shard_bytes)

    def chosen_phrases(documents: pa.Table) -> pa.Table:
        new, _ = split_copies(documents)
        found = [WordWindows(texts, window).phrases()[0] for _, texts in sliced(new.column("text"))]
        phrases, counts = np.unique(np.concatenate(found) if found else np.zeros(0, f"<U{PHRASE}"), return_counts=True)
        shard = documents.column("shard")[0].as_py()
        return pa.table([pa.array(phrases.tolist(), pa.string()), np.full(len(phrases), shard), counts], names=["phrase", "shard", "n"])

    def located_windows(documents: pa.Table, phrases: pa.Table) -> pa.Table:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases.column("phrase").to_pylist():
            automaton.add_word(phrase)
        automaton.make_automaton()
        new, _ = split_copies(documents)
        texts, found = new.column("text"), []
        for base, held in sliced(texts) if len(automaton) else ():
            windows = WordWindows(held, window)
            hit = np.zeros(len(windows.words) + 1, bool)
            hit[[end - PHRASE + 1 for end, _ in automaton.iter(windows.letters.tobytes().decode("utf-32-le"))]] = True
            chosen = hit[windows.phrase]
            starts, phrase, text = windows.starts[chosen], windows.phrase[chosen], windows.text[chosen]
            if len(starts):
                part = (mixed(sequence_hashes(windows.letters.astype(np.uint64), PHRASE)[phrase]) % np.uint64(parts)).astype(np.int64)
                found.append((text + base, starts - windows.bounds[text], phrase, part, *_hashes(windows.words, starts, window)))
        cut: dict[int, list[bytes]] = {}

        def text_of(row: int, start: int, n: int) -> bytes:
            if row not in cut:  # rows come in order, so one text is held at a time
                cut.clear()
                cut[row] = texts[row].as_py().encode().split()
            return b" ".join(cut[row][start : start + n - 1 + window])

        return settle_shard(new, parts, found, text_of)

    def repeated_windows(rows: pa.Table) -> pa.Table:
        def hashes(texts: list[bytes], n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            words, bounds = words_of(texts)
            return _hashes(words, np.repeat(bounds[:-1] - np.cumsum(n) + n, n) + np.arange(n.sum()), window)

        return settle_between_shards(rows, hashes)

    def kept_words(documents: pa.Table, marks: pa.Table) -> pa.Table:
        new, copies = split_copies(documents)
        spans, rows = covered(marks, window), []
        for doc, twin, text in zip(new.column("doc").to_pylist(), new.column("twin").to_pylist(), new.column("text")):
            words, gone = text.as_py().encode().split(), spans.get((doc, twin), [])
            bounds = [0, *(bound for span in gone for bound in span), len(words)]
            kept = b" ".join(word for a, b in zip(bounds[::2], bounds[1::2]) for word in words[a:b])
            rows.append((doc, len(words), sum(high - low for low, high in gone), kept.decode()))
        for doc, text in zip(copies.column("doc").to_pylist(), copies.column("text")):
            words = text.as_py().encode().split()
            rows.append((doc, len(words), len(words), "") if len(words) >= window else (doc, len(words), 0, b" ".join(words).decode()))
        return as_table(KEPT_ROWS, rows)

    phrases = (
        sharded.groupBy("shard").applyInArrow(chosen_phrases, "phrase string, shard long, n long")
        .groupBy("phrase")
        .agg(F.sum("n").alias("n"), F.collect_set("shard").alias("shards"))
        .filter("n > 1")
        .select("phrase", F.explode("shards").alias("shard"))
    )
    windows = sharded.groupBy("shard").cogroup(phrases.groupBy("shard")).applyInArrow(located_windows, WINDOW_ROWS)
    marks = windows.groupBy("part").applyInArrow(repeated_windows, MARK_ROWS)
    kept = sharded.groupBy("shard").cogroup(marks.groupBy("shard")).applyInArrow(kept_words, KEPT_ROWS)
    return kept.select(original_id(F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept")
