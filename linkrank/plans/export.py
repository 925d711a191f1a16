"""Text outputs: rank lines and edge-list lines, one folder per graph.

Folders are ``<out_dir>/graph_id=<id>/``; every line reads back to the exact numbers
(see :mod:`linkrank.functions.formatting`).  Rows are rebalanced by graph before
writing: a small graph gets one file, and a large one is split over tasks by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.formatting import edge_line_text, rank_line_text


def _write_text_by_graph(lines: DataFrame, out_dir: str) -> None:
    (
        lines.hint("rebalance", "graph_id")
        .sortWithinPartitions("graph_id")
        .select("graph_id", F.col("line").alias("value"))
        .write.mode("overwrite")
        .partitionBy("graph_id")
        .text(out_dir)
    )


def rank_lines(ranks: DataFrame) -> DataFrame:
    """``graph_id, id, line`` with ``line = (id,rank)``."""
    return ranks.select("graph_id", "id", rank_line_text(F.col("id"), F.col("rank")).alias("line"))


def write_rank_lines(ranks: DataFrame, out_dir: str) -> DataFrame:
    """Write ``(id,rank)`` lines per graph folder; returns the lines read back from the files."""
    _write_text_by_graph(rank_lines(ranks), out_dir)
    back = ranks.sparkSession.read.text(out_dir)
    inner = F.regexp_extract("value", r"^\((-?[0-9]+),", 1)
    return back.select(
        F.col("graph_id").cast("bigint"), inner.cast("bigint").alias("id"), F.col("value").alias("line")
    )


def edge_lines(edges: DataFrame) -> DataFrame:
    """``graph_id, src, dst, line`` with ``line = src,dst,weight``."""
    return edges.select(
        "graph_id", "src", "dst", edge_line_text(F.col("src"), F.col("dst"), F.col("weight")).alias("line")
    )


def export_edge_lines(edges: DataFrame, out_dir: str) -> DataFrame:
    """Write edge-list text per graph folder; returns the lines read back with their cells."""
    _write_text_by_graph(edge_lines(edges), out_dir)
    back = edges.sparkSession.read.text(out_dir)
    fields = F.split("value", ",")
    return back.select(
        F.col("graph_id").cast("bigint"),
        F.get(fields, 0).cast("bigint").alias("src"),
        F.get(fields, 1).cast("bigint").alias("dst"),
        F.col("value").alias("line"),
    )
