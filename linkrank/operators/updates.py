"""Cell update feed: validation, quarantine and last-event-wins merge into edge tables.

An update is valid when its ``op`` (trimmed, lower-cased) is ``upsert`` or ``delete``,
both endpoints are nodes of its graph, and an upsert carries a finite weight.  Per cell,
the valid update with the greatest ``(event_time, update_id)`` decides: an upsert sets
the weight, a delete removes the cell.  ``ingest_time`` never matters, so late rows
count by the time of their event and a redelivered ``update_id`` counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .edges import EDGE_COLUMNS, mark_known_endpoints

BAD_OP = "bad_op"
UNKNOWN_ENDPOINT = "unknown_endpoint"
MISSING_WEIGHT = "missing_weight"


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (redelivered rows are exact copies)."""
    return updates.dropDuplicates(["update_id"])


def classify_updates(updates: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Add ``op_norm`` and ``reason`` (null when valid) to distinct updates."""
    op = F.lower(F.trim(F.col("op")))
    u = mark_known_endpoints(distinct_updates(updates).withColumn("op_norm", op), nodes_set)
    reason = (
        F.when(~F.col("op_norm").isin("upsert", "delete") | F.col("op_norm").isNull(), F.lit(BAD_OP))
        .when(~F.col("known"), F.lit(UNKNOWN_ENDPOINT))
        .when((F.col("op_norm") == "upsert") & ~_finite(F.col("weight")), F.lit(MISSING_WEIGHT))
    )
    return u.withColumn("reason", reason).drop("known")


def quarantine_cell_updates(updates: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Each invalid update once: ``update_id, graph_id, reason``."""
    return (
        classify_updates(updates, nodes_set)
        .where(F.col("reason").isNotNull())
        .select("update_id", "graph_id", "reason")
    )


def valid_updates(updates: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Valid distinct updates: ``update_id, graph_id, src, dst, op, weight, event_time``."""
    return (
        classify_updates(updates, nodes_set)
        .where(F.col("reason").isNull())
        .select(
            "update_id", "graph_id", "src", "dst", F.col("op_norm").alias("op"), "weight", "event_time"
        )
    )


def latest_per_cell(valid: DataFrame) -> DataFrame:
    """The deciding update per cell: ``graph_id, src, dst, op, weight, event_time, update_id``.

    ``max_by`` over ``(event_time, update_id)`` is a partial aggregation, so a hot cell
    is reduced map-side before the shuffle.
    """
    order = F.struct("event_time", "update_id")
    last = F.max_by(F.struct("op", "weight", "event_time", "update_id"), order)
    return valid.groupBy("graph_id", "src", "dst").agg(last.alias("u")).select(
        "graph_id", "src", "dst", "u.op", "u.weight", "u.event_time", "u.update_id"
    )


def apply_cell_updates(edges: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge the deciding update of each cell into an edge table (full outer join on the cell)."""
    u = latest.select(
        "graph_id", "src", "dst", F.col("op").alias("_op"), F.col("weight").alias("_w")
    )
    merged = edges.join(u, ["graph_id", "src", "dst"], "full")
    return merged.where(F.col("_op").isNull() | (F.col("_op") == "upsert")).select(
        "graph_id",
        "src",
        "dst",
        F.when(F.col("_op") == "upsert", F.col("_w")).otherwise(F.col("weight")).alias("weight"),
    )


def merge_cell_updates(edges: DataFrame, updates: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """New edge table after applying every valid update, latest event per cell wins."""
    return apply_cell_updates(edges, latest_per_cell(valid_updates(updates, nodes_set))).select(
        *EDGE_COLUMNS
    )


def edges_as_of(
    edges: DataFrame, updates: DataFrame, nodes_set: DataFrame, as_of: str
) -> DataFrame:
    """Edge table as it stood at ``as_of`` (updates with ``event_time <= as_of``)."""
    valid = valid_updates(updates, nodes_set).where(
        F.col("event_time") <= F.lit(as_of).cast("timestamp_ntz")
    )
    return apply_cell_updates(edges, latest_per_cell(valid)).select(*EDGE_COLUMNS)


def updated_graphs(updates: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Graphs with at least one valid update."""
    return valid_updates(updates, nodes_set).select("graph_id").distinct()
