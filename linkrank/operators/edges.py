"""Edge-list ingest: raw text lines to a clean, last-wins weighted edge table.

All operators take and return DataFrames and work on many graphs at once, keyed by
``graph_id``.  Column conventions:

* lines: ``graph_id, file_path, line_no, value``
* node set: ``graph_id, id`` (distinct)
* edges (cells): ``graph_id, src, dst, weight``, unique per ``(graph_id, src, dst)``

Lines and cells are checked against the few endpoints that are no nodes, not against all nodes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (
    BLANK,
    COMMENT,
    MALFORMED,
    NON_FINITE,
    PARSED,
    UNKNOWN_ENDPOINT,
    is_comment,
    line_tests,
    outcome_of,
    with_fields,
)
from ..session import join_by_key

LINE_COLUMNS = ["graph_id", "file_path", "line_no", "value"]
EDGE_COLUMNS = ["graph_id", "src", "dst", "weight"]


def read_edge_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with the four fixed columns, values untouched, nothing dropped."""
    return lines.select(
        F.col("graph_id").cast("bigint"),
        F.col("file_path").cast("string"),
        F.col("line_no").cast("bigint"),
        F.col("value").cast("string"),
    )


def drop_comment_lines(lines: DataFrame) -> DataFrame:
    """Remove lines whose first visible characters are ``//``; keep everything else."""
    return lines.where(~is_comment(F.col("value")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``outcome, src, dst, weight`` to each line (see :mod:`linkrank.functions.parsing`).

    The per-line tests are produced by a generator (``inline``), which the optimizer does
    not inline into later expressions or pushed-down filters, so every pattern is matched
    once per line however many columns and filters use the result.
    """
    tested = with_fields(lines).select(*lines.columns, F.inline(F.array(line_tests(F.col("value")))))
    outcome = outcome_of()
    parsed = outcome == F.lit(PARSED)
    return tested.select(
        *lines.columns,
        outcome.alias("outcome"),
        F.when(parsed, F.col("src")).alias("src"),
        F.when(parsed, F.col("dst")).alias("dst"),
        F.when(parsed, F.col("weight")).alias("weight"),
    )


def parse_edges(lines: DataFrame) -> DataFrame:
    """Typed ``(src, dst, weight)`` rows of the lines that parse; endpoints are not checked."""
    return (
        classify_lines(lines)
        .where(F.col("outcome") == PARSED)
        .select("graph_id", "file_path", "line_no", "src", "dst", "weight")
    )


def node_set(nodes: DataFrame) -> DataFrame:
    """Distinct ``(graph_id, id)`` of a nodes table (``graph_id, node_id``)."""
    return nodes.select("graph_id", F.col("node_id").alias("id")).distinct()


def dedupe_cells(parsed: DataFrame) -> DataFrame:
    """One row per ``(graph_id, src, dst)``; the last line in file order wins.

    File order is ``file_path`` (byte order) then ``line_no``.  Weights are overwritten,
    never summed.  The aggregation is partial, so a hot cell is combined map-side.
    """
    return parsed.groupBy("graph_id", "src", "dst").agg(
        F.max_by("weight", F.struct("file_path", "line_no")).alias("weight")
    )


def mark_known_endpoints(cells: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Add ``known``: both endpoints belong to the node set of the cell's graph."""
    src_ok = nodes_set.select("graph_id", F.col("id").alias("src"), F.lit(True).alias("_src_ok"))
    dst_ok = nodes_set.select("graph_id", F.col("id").alias("dst"), F.lit(True).alias("_dst_ok"))
    per_dst = cells.groupBy("graph_id", "dst").agg(F.count(F.lit(1)).alias("cells"))
    with_src = join_by_key(cells, src_ok, ["graph_id", "src"], "left")
    return (
        join_by_key(with_src, dst_ok, ["graph_id", "dst"], "left", counts=per_dst)
        .withColumn("known", F.col("_src_ok").isNotNull() & F.col("_dst_ok").isNotNull())
        .drop("_src_ok", "_dst_ok")
    )


def keep_known_endpoints(cells: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Cells whose endpoints are both nodes of their graph (two semi joins)."""
    src_ok = nodes_set.select("graph_id", F.col("id").alias("src"))
    dst_ok = nodes_set.select("graph_id", F.col("id").alias("dst"))
    return cells.join(src_ok, ["graph_id", "src"], "left_semi").join(
        dst_ok, ["graph_id", "dst"], "left_semi"
    )


def unknown_endpoints(cells: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Distinct ``(graph_id, id)`` that are the end of a cell and not a node of its graph."""
    ends = cells.select("graph_id", F.explode(F.array("src", "dst")).alias("id")).distinct()
    return ends.join(nodes_set, ["graph_id", "id"], "left_anti")


@dataclass
class EdgeIngest:
    """All products of one ingest pass over raw lines.

    ``edges`` is the clean table; ``quarantine`` lists bad lines with a reason;
    ``report`` counts lines by outcome per graph.
    """

    edges: DataFrame
    quarantine: DataFrame
    report: DataFrame


def ingest_edge_lines(
    lines: DataFrame, nodes: DataFrame, put: Callable[[DataFrame, str], DataFrame] = lambda table, name: table
) -> EdgeIngest:
    """Classify, dedupe and validate raw lines against each graph's node set.

    ``put`` may store the tables ``classified``, ``unknown``, ``edges`` and ``quarantine``, which
    several outputs share, and return what it stored; each line is then parsed once.

    Endpoints that are no nodes are rare, so lines and cells are compared with those, once they are
    known, and not with all nodes: neither is shuffled for it unless there are very many.
    """
    classified = put(classify_lines(read_edge_lines(lines)), "classified")
    parsed = classified.where(F.col("outcome") == PARSED)
    unknown = put(unknown_endpoints(parsed, node_set(nodes)), "unknown")
    src, dst = (unknown.withColumnRenamed("id", end) for end in ("src", "dst"))
    known = parsed.join(src, ["graph_id", "src"], "left_anti").join(dst, ["graph_id", "dst"], "left_anti")
    edges = put(dedupe_cells(known).select(*EDGE_COLUMNS), "edges")

    marked = classified.join(src.withColumn("_src", F.lit(True)), ["graph_id", "src"], "left").join(
        dst.withColumn("_dst", F.lit(True)), ["graph_id", "dst"], "left"
    )
    outcome = F.when(F.col("_src") | F.col("_dst"), UNKNOWN_ENDPOINT).otherwise(F.col("outcome"))
    marked = marked.select(*LINE_COLUMNS, outcome.alias("reason"))
    quarantine = put(marked.where(F.col("reason").isin(MALFORMED, NON_FINITE, UNKNOWN_ENDPOINT)), "quarantine")

    # Lines of unknown endpoints are counted where they were found, so no other line is compared again.
    outcomes = {"comments": COMMENT, "blanks": BLANK} | {name: name for name in (MALFORMED, NON_FINITE, PARSED)}
    per_line = classified.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("outcome") == outcome, 1)).alias(name) for name, outcome in outcomes.items()],
    )
    strayed = quarantine.where(F.col("reason") == UNKNOWN_ENDPOINT).groupBy("graph_id").agg(F.count(F.lit(1)).alias(UNKNOWN_ENDPOINT))
    per_cell = edges.groupBy("graph_id").agg(F.count(F.lit(1)).alias("cells"))
    report = per_line.join(strayed, "graph_id", "left").join(per_cell, "graph_id", "left").fillna(0, [UNKNOWN_ENDPOINT, "cells"])
    report = report.withColumn(PARSED, F.col(PARSED) - F.col(UNKNOWN_ENDPOINT)).withColumn("overwritten", F.col(PARSED) - F.col("cells"))
    columns = ["graph_id", "lines", "comments", "blanks", MALFORMED, NON_FINITE, UNKNOWN_ENDPOINT, PARSED, "cells", "overwritten"]
    return EdgeIngest(edges, quarantine, report.select(*columns))


def load_edge_table(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Clean edge table: parsed lines, known endpoints, last line in file order wins."""
    return ingest_edge_lines(lines, nodes).edges


def quarantine_edge_lines(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every bad line with its reason: malformed, non_finite or unknown_endpoint."""
    return ingest_edge_lines(lines, nodes).quarantine


def edge_line_report(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per graph: line counts by outcome, distinct cells kept and lines overwritten."""
    return ingest_edge_lines(lines, nodes).report


def conflicting_cells(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Cells written with at least two distinct weights, with line count and the winner."""
    parsed = parse_edges(read_edge_lines(lines))
    cells = parsed.groupBy("graph_id", "src", "dst").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("weight").alias("weights"),
        F.max_by("weight", F.struct("file_path", "line_no")).alias("final_weight"),
    )
    return keep_known_endpoints(cells.where(F.col("weights") >= 2), node_set(nodes)).select(
        "graph_id", "src", "dst", "lines", "weights", "final_weight"
    )
