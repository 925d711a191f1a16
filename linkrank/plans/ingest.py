"""Whole ingest job: raw edge lines in, a clean edge table, a quarantine and a report out.

Outputs under ``out_dir``:

* ``edges/``      the edge table, partitioned by ``graph_id`` (overwritten on rerun);
* ``quarantine/`` every bad line with its reason;
* ``report/``     per-graph line counts by outcome.

Rerunning on the same input overwrites the same folders with the same rows.  Rows are
rebalanced by graph before the partitioned write: a small graph gets one file, and a large
one is split over tasks and files by its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.edges import ingest_edge_lines
from ..session import ScratchTables


@dataclass
class IngestTables:
    edges: DataFrame
    quarantine: DataFrame
    report: DataFrame


def write_edge_table(edges: DataFrame, path: str) -> None:
    """Write an edge table partitioned by ``graph_id``, replacing what was there."""
    (
        edges.hint("rebalance", "graph_id")
        .sortWithinPartitions("graph_id", "src", "dst")
        .write.mode("overwrite")
        .partitionBy("graph_id")
        .parquet(path)
    )


def read_edge_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an edge table written by :func:`write_edge_table`."""
    # With a schema, a table without any rows can be read as well.
    return spark.read.schema("src bigint, dst bigint, weight double, graph_id bigint").parquet(path).select(
        F.col("graph_id").cast("bigint"), "src", "dst", "weight"
    )


def run_edge_ingest(lines: DataFrame, nodes: DataFrame, out_dir: str) -> IngestTables:
    """Run the ingest and write its three outputs; returns readers of the written tables."""
    spark = lines.sparkSession
    scratch, outputs = ScratchTables(spark, "ingest"), ScratchTables(spark, "ingest", out_dir)

    def put(table: DataFrame, name: str) -> DataFrame:
        if name == "quarantine":
            return outputs.put(table, name)
        if name != "edges":
            return scratch.put(table, name)
        write_edge_table(table, f"{out_dir}/edges")
        return read_edge_table(spark, f"{out_dir}/edges")

    result = ingest_edge_lines(lines, nodes, put)
    report = outputs.put(result.report, "report")
    scratch.drop("classified")
    return IngestTables(edges=result.edges, quarantine=result.quarantine, report=report)
