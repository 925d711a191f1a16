"""The whole job from files: edge-list text in, per-graph ranks out.

Reads ``graph_id=<id>`` folders of edge-list files with exact line order, runs the
ingest (quarantine, unknown endpoints, last-wins dedupe), ranks every graph with its own
parameters, and writes the clean edges, the quarantine, the ranks (partitioned by
``graph_id``) and the per-step trace under ``out_dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.edges import node_set
from ..operators.ranking import run_pagerank
from ..sources.text import read_edge_text
from .ingest import run_edge_ingest
from .params import valid_rank_params, validate_graph_params


@dataclass
class TextRanking:
    ranks: DataFrame
    trace: DataFrame
    rejected_graphs: DataFrame
    quarantine: DataFrame


def rank_edge_files(
    spark: SparkSession, edge_path: str, nodes: DataFrame, graphs: DataFrame, out_dir: str
) -> TextRanking:
    """Rank the graphs whose edge files lie under ``edge_path``; invalid parameters are reported."""
    lines = read_edge_text(spark, edge_path)
    ingest = run_edge_ingest(lines, nodes, f"{out_dir}/ingest")
    validate_graph_params(graphs).where(~F.col("valid")).write.mode("overwrite").parquet(
        f"{out_dir}/rejected_graphs"
    )
    run = run_pagerank(ingest.edges, node_set(nodes), valid_rank_params(graphs))
    run.ranks.write.mode("overwrite").partitionBy("graph_id").parquet(f"{out_dir}/ranks")
    run.trace.write.mode("overwrite").parquet(f"{out_dir}/trace")
    return TextRanking(
        # Without any valid graph there is no file to take the schema from.
        ranks=spark.read.schema(run.ranks.schema).parquet(f"{out_dir}/ranks").select(run.ranks.columns),
        trace=spark.read.parquet(f"{out_dir}/trace"),
        rejected_graphs=spark.read.parquet(f"{out_dir}/rejected_graphs"),
        quarantine=ingest.quarantine,
    )
