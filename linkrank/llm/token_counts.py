"""Token counts under greedy longest-match word pieces, in time linear in the text.

A trie of the vocabulary gets failure links in the manner of Aho and Corasick: where a match
cannot go on, the link leads to the node that the rest of the text read so far would reach
after its longest pieces are taken off.  Each link knows how many pieces that takes off, so
the number of pieces is summed without cutting the word.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words whose count each task keeps; it starts afresh when so many are held.
KEPT_WORDS = 200_000


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter:
    """Counts the longest-match pieces of words over a byte vocabulary.

    Every single byte counts as a piece, so each word can be cut.
    """

    def __init__(self, pieces: list[bytes]):
        self.step: dict[int, int] = {}  # node * 256 + byte -> node
        final = [False]
        for piece in [*(bytes([b]) for b in range(256)), *pieces]:
            node = 0
            for byte in piece:
                node = self.step.setdefault(node << 8 | byte, len(final))
                if node == len(final):
                    final.append(False)
            final[node] = bool(piece)
        self._link(final)

    def _link(self, final: list[bool]) -> None:
        """Set ``fail`` and ``popped`` of each node, nearest to the root first."""
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, node in self.step.items():
            children.setdefault(edge >> 8, []).append((edge & 255, node))
        self.fail, self.popped = [0] * len(final), [0] * len(final)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in children.get(parent, ()):
                if final[node]:
                    self.popped[node] = 1
                else:
                    at, popped = self.fail[parent], self.popped[parent]
                    while (onward := self.step.get(at << 8 | byte)) is None:
                        popped += self.popped[at]
                        at = self.fail[at]
                    self.fail[node], self.popped[node] = onward, popped
                waiting.append(node)

    def count(self, word: bytes) -> int:
        """Number of pieces when the longest piece is taken off again and again."""
        step, fail, popped = self.step, self.fail, self.popped
        node = total = 0
        for byte in word:
            while (onward := step.get(node << 8 | byte)) is None:
                total += popped[node]
                node = fail[node]
            node = onward
        while node:
            total += popped[node]
            node = fail[node]
        return total


class _Counts(dict):
    """Counts by word, each computed when first asked for."""

    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[word] = self.counter.count(b" " + word)
        return found


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Number of words and word pieces of each document: ``doc_id, n_words, n_tokens``.

    Each white-space separated word is cut together with one space before it, as byte-level
    vocabularies hold word beginnings.  The vocabulary is read once by the driver and its
    trie, of fixed size, is broadcast.  Null and empty texts have 0 of both; repeated rows
    are counted again; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(read_pieces(vocabulary_path)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(shared.value)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                cut = (text.as_py() or "").encode().split()
                words.append(len(cut))
                tokens.append(sum(map(counts.__getitem__, cut)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(counted, "doc_id long, n_words long, n_tokens long")
