"""Links between similar items that share a bucket, without a row per pair.

Each item has one bucket key per hash table.  The members of a bucket meet in blocks of
bounded size, where all pairs are compared at once; what leaves a block is a number of links
per item and one link towards its group.  A pair that meets in several tables counts in the
first of them only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import spread_join

# Items of a bucket that meet in one block come from one or two parts of about this many.
PART = 1000
BLOCK = ["table", "key", "one", "other"]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``BLOCK`` columns."""
    held, held_key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy().astype(np.int64) for name in BLOCK])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = keys[:, start].tolist()
            if key != held_key and held:
                yield pa.Table.from_batches(held)
                held = []
            held_key = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _block_links(block: pa.Table, similar: Callable[[list[pa.Scalar]], np.ndarray]) -> tuple[np.ndarray, ...]:
    """Items with links in the block, their numbers of linked rows, and their group's first item.

    An item is its number and its twin; one that stands in several rows counts once.
    """
    names = np.stack([block.column(name).to_numpy() for name in ("item", "twin")], 1)
    names, at = np.unique(names, axis=0, return_index=True)
    part, copies = (block.column(name).to_numpy()[at] for name in ("part", "copies"))
    keys = np.array(block.column("keys").to_pylist())[at]
    table, one, other = (block.column(name)[0].as_py() for name in ("table", "one", "other"))
    payload = block.column("payload")
    linked = similar([payload[i] for i in at.tolist()]) & ~np.eye(len(at), dtype=bool)
    if one != other:
        linked &= part[:, None] != part
    for earlier in range(table):
        linked &= keys[:, earlier][:, None] != keys[:, earlier]
    touched = linked.any(1)
    linked, names = linked[touched][:, touched], names[touched]
    first = np.arange(len(names))
    while len(names):
        lower = np.minimum(first, np.where(linked, first, len(names)).min(1))
        if (lower == first).all():
            break
        first = lower
    return *names.T, linked @ copies[touched].astype(np.int64), *names[first].T


def link_similar(items: DataFrame, payloads: DataFrame, similar: Callable[[list[pa.Scalar]], np.ndarray]) -> DataFrame:
    """Links found between items: ``item, twin, links, first, first_twin``, with several rows per item.

    ``items`` has ``item`` (long), ``twin`` (long, tells items of one number apart), ``copies``
    (rows that the item stands for) and ``keys`` (one bucket per table); ``payloads`` has
    ``item``, ``twin`` and ``payload``, from which ``similar`` says which pairs are linked.

    Buckets with the same members as one of an earlier table are skipped: their pairs have met.
    """
    placed = items.select("item", "twin", F.posexplode("keys").alias("table", "key"))
    member = F.xxhash64("item", "twin")
    buckets = (
        placed.groupBy("table", "key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(member, 20)).alias("sum"), F.bit_xor(member).alias("xor"))
        .filter("n > 1")
        .groupBy("n", "sum", "xor")
        .agg(F.min(F.struct("table", "key")).alias("at"))
        .select("at.table", "at.key", F.ceil(F.col("n") / PART).alias("parts"))
    )
    part = F.pmod(F.xxhash64("twin", "item"), F.col("parts"))
    met = (
        spread_join(placed, buckets, ["table", "key"], "item")
        .withColumn("part", part)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("item", "twin", "table", "key", "part", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"))
    )
    loaded = met.join(items.select("item", "twin", "copies", "keys"), ["item", "twin"]).join(payloads, ["item", "twin"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            columns = _block_links(block, similar)
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "twin", "links", "first", "first_twin"])

    return loaded.repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInArrow(linked, "item long, twin long, links long, first long, first_twin long")
