"""Near duplicates among embeddings by Euclidean p-stable hashing.

Each table projects the normalised vectors on random directions and cuts every projection
into cells of equal width; vectors in the same cells share a bucket and are compared by exact
cosine.  Cosine c is Euclidean distance sqrt(2 - 2c) between normalised vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_groups
from linkrank.llm.similar_items import link_similar
from linkrank.llm.tables import stored


def _bucket_keys(vectors: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """One key per vector and table."""
    random = np.random.default_rng((seed, vectors.shape[1]))
    directions = random.standard_normal((vectors.shape[1], tables * projections))
    cells = np.floor((vectors @ directions + random.uniform(0, width, tables * projections)) / width).astype(np.int64)
    return (cells.reshape(-1, tables, projections) * random.integers(1, 1 << 62, projections)).sum(2)


def _cosine_links(least: float):
    def similar(payload: list[pa.Scalar]) -> np.ndarray:
        vectors = [np.frombuffer(value.as_py()) for value in payload]
        linked = np.zeros((len(vectors), len(vectors)), bool)
        for size in {len(v) for v in vectors}:
            same = np.flatnonzero([len(v) == size for v in vectors])
            block = np.stack([vectors[i] for i in same])
            linked[np.ix_(same, same)] = block @ block.T >= least
        return linked

    return similar


def link_embeddings(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.9,
    tables: int = 32, projections: int = 10, width: float = 2.0, seed: int = 0,
) -> DataFrame:
    """Each vector's links of cosine ``least`` or more and its connected group.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other vectors linked with it),
    ``component_id`` (smallest id in its group) and ``kept`` (whether that is its own).  With
    the default settings a pair at cosine 0.9 shares a bucket with probability 0.99, and a
    closer one with more.

    Vectors that are null, empty or zero, or hold null or non-finite components, link with
    nothing.  Equal vectors are compared once and all counted.  Vectors of different lengths
    never link.  Different vectors under one id stay different vectors.  A null id stays null,
    orders last and links as others do.  An empty table gives no rows.
    """
    usable = F.coalesce(
        F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector_column, lambda x: x != 0), F.lit(False)
    )
    number = F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1))
    rows = vectors.select(number.alias("id"), F.when(usable, F.col(vector_column).cast("array<double>")).alias("vector"))
    rows = rows.select("id", "vector", F.sha2(F.to_json(F.struct("vector")), 256).alias("same")).withColumn("twin", F.xxhash64("same"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(v, float) for v in batch.column("vector").to_pylist()]
            scaled = [v / np.abs(v).max() for v in found]
            scaled = [v / np.sqrt(v @ v) for v in scaled]
            keys = [_bucket_keys(v[None], tables, projections, width, seed)[0] for v in scaled] if len({len(v) for v in scaled}) > 1 else _bucket_keys(np.stack(scaled), tables, projections, width, seed) if scaled else []
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("item", "twin", "copies")), pa.array([k.tolist() for k in keys], pa.list_(pa.int64())), pa.array([v.tobytes() for v in scaled], pa.binary())],
                ["item", "twin", "copies", "keys", "payload"],
            )

    distinct = rows.filter("vector is not null").groupBy("same").agg(F.min("id").alias("item"), F.first("twin").alias("twin"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    items = stored(
        distinct.select("item", "twin", "copies", "vector").mapInArrow(hashed, "item long, twin long, copies long, keys array<long>, payload binary"), "vectors"
    )
    links = stored(link_similar(items.drop("payload"), items.select("item", "twin", "payload"), _cosine_links(least)), "vector-links")
    return with_groups(rows.select("id", "twin", F.when(F.col("vector").isNotNull(), F.col("same")).alias("same")), links).select(
        F.when(F.col("id") != 2**63 - 1, F.col("id")).alias(id_column), "n_links",
        F.when(F.col("component") != 2**63 - 1, F.col("component")).alias("component_id"), "kept",
    )


def with_groups(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``id``, ``twin``, ``n_links``, ``component`` and ``kept`` of each row, from the links between items.

    ``rows`` has ``id``, ``twin`` (tells different contents of one id apart) and ``same``; rows
    with an equal ``same`` are copies, of which the smallest id is the item.  A row with a null
    ``same`` has no links.  ``component`` is the smallest id of the row's group, and ``kept``
    says that the row is the group's first by id and twin.
    """
    node = lambda number, twin: F.struct(F.col(number).alias("id"), F.col(twin).alias("twin"))
    copies = rows.filter("same is not null").groupBy("same").agg(F.min("id").alias("item"), F.first("twin").alias("twin"), F.count(F.lit(1)).alias("copies"))
    groups = connected_groups(links.filter("item != first or twin != first_twin").select(node("item", "twin").alias("a"), node("first", "first_twin").alias("b")))
    per_item = (
        copies.join(links.groupBy("item", "twin").agg(F.sum("links").alias("links")), ["item", "twin"], "left")
        .join(groups.select(F.col("node.id").alias("item"), F.col("node.twin").alias("twin"), "component"), ["item", "twin"], "left")
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", node("item", "twin")).alias("component"))
    )
    first = F.coalesce("component", node("id", "twin"))
    return rows.join(per_item, "same", "left").select(
        "id", "twin", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), first.id.alias("component"), (first == node("id", "twin")).alias("kept")
    )
