"""Exact copies among documents, with the frequent texts taken out before the shuffle.

Each task counts text hashes in a Misra-Gries summary of at most ``counters`` entries.  Added
up, the summaries miss at most ``rows / (counters + 1)`` occurrences of any text, so every text
with twice that many rows is among those counted that often, of which there are at most
``counters + 1``.  Their exact group sizes and staying rows are found by a partial aggregation
and broadcast, so copies of frequent texts are settled where they are.  All other texts meet in
a shuffle, in which none of them holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: F.Column) -> F.Column:
    """The text with A-Z in lower case and all else unchanged; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def add_counts(summary: dict[str, int], counts: dict[str, int], counters: int) -> dict[str, int]:
    """Misra-Gries summary of two together: at most ``counters`` entries, each too low by at
    most ``rows / (counters + 1)`` and never too high.
    """
    merged = dict(summary)
    for key, count in counts.items():
        merged[key] = merged.get(key, 0) + count
    if len(merged) <= counters:
        return merged
    taken = sorted(merged.values(), reverse=True)[counters]
    return {key: count - taken for key, count in merged.items() if count > taken}


def frequent_values(rows: DataFrame, column: str, counters: int) -> DataFrame:
    """At most ``counters + 1`` values of ``column``, among them every value that at least
    ``2 / (counters + 1)`` of all rows hold.
    """

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary: dict[str, int] = {}
        for batch in batches:
            values, counts = pc.value_counts(batch.column(0)).flatten()
            summary = add_counts(summary, dict(zip(values.to_pylist(), counts.to_pylist())), counters)
        yield pa.RecordBatch.from_pydict({"value": pa.array(summary, pa.string()), "seen": pa.array(summary.values(), pa.int64())})

    least = rows.count() / (counters + 1)
    found = rows.select(column).mapInArrow(summarised, "value string, seen long").groupBy("value").agg(F.sum("seen").alias("seen"))
    return found.filter(F.col("seen") >= least).select(F.col("value").alias(column))


def group_copies(docs: DataFrame, counters: int = 10_000) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``, one row per row of ``docs``.

    Texts are equal when :func:`normalised` makes them identical.  Of equal texts the row with
    the largest ``doc_id`` stays, and ``keep_id`` is that id; a null id counts as the smallest.
    Rows that also share the id are copies of each other, of which one stays.  Null and empty
    texts are equal; an empty table gives no rows; other columns are not looked at.
    """
    hashed = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.sha2(normalised(F.col("text")), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "hashes",
    )
    winners = lambda rows: rows.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row")).alias("winner"), F.count(F.lit(1)).alias("group_size")
    )
    candidates = frequent_values(hashed, "text_sha256", counters)
    frequent = F.broadcast(stored(winners(hashed.join(F.broadcast(candidates), "text_sha256", "left_semi")), "frequent"))
    others = hashed.join(frequent, "text_sha256", "left_anti")
    settled = hashed.join(frequent, "text_sha256").unionByName(others.join(winners(others), "text_sha256"))
    return settled.select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("winner.row")).alias("kept"), "text_sha256"
    )
