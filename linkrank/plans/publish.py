"""Releasing a ranking: labelled ranks beside the previous ones, visible only once complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import run_pagerank
from ..operators.reports import node_labels
from ..streaming.versions import Versions
from .params import valid_rank_params, validate_graph_params


def publish_ranking(
    edges: DataFrame, nodes: DataFrame, nodes_set: DataFrame, graphs: DataFrame, previous: DataFrame, out_dir: str
) -> DataFrame:
    """Rank the valid graphs of the catalog and release the result under ``out_dir``.

    ``previous`` has the earlier ranks as ``graph_id, id, value``.  Each release is a folder of
    its own, partitioned by ``graph_id``, that readers see once it is whole (see
    :class:`linkrank.streaming.versions.Versions`); a failed run leaves the last one as it was.
    Graphs with invalid parameters are written to ``rejected_graphs`` with their problem.
    """
    validate_graph_params(graphs).where("not valid").write.mode("append").parquet(f"{out_dir}/rejected_graphs")
    ranks = run_pagerank(edges, nodes_set, valid_rank_params(graphs)).ranks
    before = previous.select("graph_id", "id", F.col("value").alias("previous_rank"))
    release = (
        ranks.join(node_labels(nodes), ["graph_id", "id"], "left")
        .join(before, ["graph_id", "id"], "left")
        .withColumn("change", F.col("rank") - F.col("previous_rank"))
        .select("graph_id", "id", "label", "rank", "iterations", "previous_rank", "change")
    )
    releases = Versions(edges.sparkSession, f"{out_dir}/releases")
    # All releases have the same number, of which the last one committed is read.
    releases.commit(release.hint("rebalance", "graph_id"), 0, partition_by=["graph_id"])
    return releases.latest().withColumn("graph_id", F.col("graph_id").cast("long")).select(release.columns)
