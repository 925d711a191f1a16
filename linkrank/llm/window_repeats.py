"""What removing repeated words and removing repeated byte strings have in common.

Documents are dealt to shards.  A shard settles repeats among its own documents and sends
windows that may repeat elsewhere, as short stretches of text, to where equal windows of other
shards arrive.  Both report windows to remove as ``MARKS``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import spread_join
from linkrank.llm.packed import text_slices
from linkrank.llm.tables import keyed_documents
from linkrank.session import shuffle_partitions

# A group in which windows of different shards meet gets those of so many shards' worth of text at most, on average.
SHARDS_PER_PART = 4

# Windows to remove: ``n`` of them that start one after the other.
MARKS = ["shard", "doc", "twin", "start", "n"]
MARK_ROWS = "shard long, doc long, twin long, start long, n long"
# Marks, and stretches of text with ``n`` windows that are still open.
WINDOW_ROWS = "shard long, part long, doc long, twin long, start long, n long, bytes binary"


def sharded_documents(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """``shard, doc, twin, text`` of all documents, dealt to shards of about equal size, and the
    number of groups in which windows of different shards should meet, which grows with the text.

    Every document whose whole text comes earlier has a second row, with a null text: all its
    windows repeat, so nothing else needs to be found out about it.
    """
    keyed = keyed_documents(docs)
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sharded = keyed.select(F.pmod(F.xxhash64("doc", "twin"), F.lit(size // shard_bytes + 1)).alias("shard"), "doc", "twin", "text")
    same = sharded.select("shard", "doc", "twin", F.md5("text").alias("same"))
    groups = same.groupBy("same").agg(F.min(F.struct("doc", "twin")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    later = spread_join(same, groups, ["same"], "doc").filter("struct(doc, twin) != first").distinct()
    parts = max(shuffle_partitions(docs.sparkSession), size // (SHARDS_PER_PART * shard_bytes) + 1)
    return sharded.union(later.select("shard", "doc", "twin", F.lit(None).cast("string"))), parts


def split_copies(documents: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Documents of a shard whose text is new, and those that copy an earlier one."""
    is_text = documents.column("text").is_valid().to_numpy()
    keys = list(zip(documents.column("doc").to_pylist(), documents.column("twin").to_pylist()))
    copies = {key for key, text in zip(keys, is_text) if not text}
    copied = np.fromiter((key in copies for key in keys), bool, len(keys))
    return documents.filter(pa.array(is_text & ~copied)), documents.filter(pa.array(is_text & copied))


def as_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Rows as a table; ``schema`` names columns of kind long, string or binary."""
    fields = [field.split() for field in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.table([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows) if rows else [[]] * len(fields), fields)], names=[name for name, _ in fields])


def sliced(texts: pa.ChunkedArray) -> Iterator[tuple[int, list[bytes]]]:
    """Place of the first, and the texts, of each slice of a column."""
    base = 0
    for chunk in texts.chunks:
        for first, held in text_slices(chunk):
            yield base + first, held
        base += len(chunk)


def turns_of(doc: np.ndarray, twin: np.ndarray) -> np.ndarray:
    """Ranks of documents; equal for rows that repeat a whole row."""
    order = np.lexsort((twin, doc))
    new = np.append(False, (np.diff(doc[order]) != 0) | (np.diff(twin[order]) != 0))[: len(order)]
    turns = np.empty(len(order), np.int64)
    turns[order] = np.cumsum(new)
    return turns


def later_ones(one: np.ndarray, other: np.ndarray, turn: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows have an equal one with an earlier turn, or the same turn and earlier start.

    ``one`` and ``other`` are two hashes of each window.
    """
    order = np.lexsort((start, turn, other, one))
    new = np.append(True, (one[order][1:] != one[order][:-1]) | (other[order][1:] != other[order][:-1]))[: len(order)]
    leader = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (turn[order] != turn[leader]) | (start[order] != start[leader])
    return later


def stretches(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of stretches in which the last column counts up by one and the
    others stay the same.
    """
    *same, counting = columns
    broken = np.append(True, np.diff(counting) != 1)[: len(counting)]
    for column in same:
        broken[1:] |= np.diff(column) != 0
    first = np.flatnonzero(broken)
    return first, np.diff(np.append(first, len(counting)))


def settle_shard(
    documents: pa.Table, parts: int,
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]],
    text_of: Callable[[int, int, int], bytes],
) -> pa.Table:
    """Windows of a shard that repeat in it as marks, and the others as open stretches.

    ``found`` has, per slice, the row, start, sample, meeting place and two hashes of each
    window that may repeat; ``text_of`` gives the text of ``n`` windows from a row and start.
    """
    if not found or not documents.num_rows:
        return as_table(WINDOW_ROWS, [])
    row, start, sample, part, one, other = (np.concatenate(column) for column in zip(*found))
    doc, twin = documents.column("doc").to_numpy(), documents.column("twin").to_numpy()
    shard = documents.column("shard")[0].as_py()
    later = later_ones(one, other, turns_of(doc, twin)[row], start)
    first, length = stretches(row[later], start[later])
    at = row[later][first]
    marks = pa.table([np.full(len(at), shard), np.full(len(at), shard % parts), doc[at], twin[at], start[later][first], length, pa.nulls(len(at), pa.binary())], names=[f.split()[0] for f in WINDOW_ROWS.split(", ")])
    row, start, sample, part = (column[~later] for column in (row, start, sample, part))
    first, length = stretches(row, sample, start)
    at, begin = row[first], start[first]
    texts = pa.array([text_of(*window) for window in zip(at.tolist(), begin.tolist(), length.tolist())], pa.binary())
    return pa.concat_tables([marks, pa.table([np.full(len(at), shard), part[first], doc[at], twin[at], begin, length, texts], names=marks.column_names)])


def settle_between_shards(rows: pa.Table, hashes: Callable[[list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """Pass on marks, and turn open windows that come earlier in another shard into marks.

    ``hashes`` gives the two hashes of all windows of some texts with so many windows each.
    """
    is_open = rows.column("bytes").is_valid().to_numpy()
    marks = rows.filter(pa.array(~is_open)).select(MARKS)
    rows = rows.filter(pa.array(is_open))
    if not rows.num_rows:
        return marks
    shard, doc, twin, start, n = (rows.column(name).to_numpy() for name in MARKS)
    column, found = rows.column("bytes").combine_chunks(), []
    for first in range(0, len(n), 4096):
        found.append(hashes(column[first : first + 4096].to_pylist(), n[first : first + 4096]))
    row = np.repeat(np.arange(len(n)), n)
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    later = later_ones(*map(np.concatenate, zip(*found)), turns_of(doc, twin)[row], start[row] + offset)
    row, offset = row[later], offset[later]
    first, length = stretches(row, offset)
    at = row[first]
    more = pa.table([shard[at], doc[at], twin[at], start[at] + offset[first], length], names=MARKS)
    return pa.concat_tables([marks.cast(more.schema), more])


def covered(marks: pa.Table, size: int) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """By document, the separate stretches that windows of ``size`` to remove cover, in order."""
    found: dict[tuple[int, int], list[tuple[int, int]]] = {}
    doc, twin, start, n = (marks.column(name).to_numpy() for name in MARKS[1:])
    order = np.lexsort((start, twin, doc))
    for d, t, low, high in zip(doc[order].tolist(), twin[order].tolist(), start[order].tolist(), (start + n - 1 + size)[order].tolist()):
        spans = found.setdefault((d, t), [])
        if spans and low <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(high, spans[-1][1]))
        else:
            spans.append((low, high))
    return found
