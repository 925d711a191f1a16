"""Edge-list text files as raw lines with exact file order.

``read_edge_text`` returns the same columns as the ``edge_lines`` table:
``graph_id, file_path, line_no, value``.  Line numbers are exact and 1-based without
reading any file in one task: each input split numbers its own lines, and a small
per-split count table, prefix-summed per file, gives every split its offset.

The graph of a file comes from a ``graph_id=<id>`` folder in its path (the layout the
text exporters write), or from the ``graph_id`` argument for a single-graph folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_edge_text(spark: SparkSession, path: str, graph_id: int | None = None) -> DataFrame:
    """Raw lines of all text files under ``path`` with graph, file and line number."""
    raw = spark.read.text(path)
    has_graph_folder = "graph_id" in raw.columns
    if not has_graph_folder and graph_id is None:
        raise ValueError("files are not in graph_id=<id> folders; pass graph_id")
    graph = F.col("graph_id").cast("bigint") if has_graph_folder else F.lit(int(graph_id)).cast("bigint")
    lines = raw.select(
        graph.alias("graph_id"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    # Rows of one split arrive in file order; number them within the split.
    in_split = Window.partitionBy("file_path", "split_start").orderBy("_pos")
    numbered = lines.withColumn("_n", F.row_number().over(in_split))
    splits = numbered.groupBy("file_path", "split_start").agg(F.max("_n").alias("_count"))
    per_file = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file_path",
        "split_start",
        F.coalesce(F.sum("_count").over(per_file), F.lit(0)).alias("_before"),
    )
    return numbered.join(offsets, ["file_path", "split_start"]).select(
        "graph_id",
        "file_path",
        (F.col("_before") + F.col("_n")).cast("bigint").alias("line_no"),
        "value",
    )
