"""Everything that rankings of a set of graphs start from, written once for reuse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..operators.matrix import transition_matrix
from ..operators.ranking import dangling_mass, initial_ranks, node_out_weights


@dataclass
class RankingInputs:
    """``matrix`` (``graph_id, src, dst, weight``), ``nodes`` (``graph_id, id, out_weight,
    dangling, rank``) and ``mass`` (``graph_id, dangling, mass``), read from ``out_dir``.
    """

    matrix: DataFrame
    nodes: DataFrame
    mass: DataFrame


def write_ranking_inputs(edges: DataFrame, nodes_set: DataFrame, out_dir: str) -> RankingInputs:
    """Write the transition matrix, node state and start dangling mass below ``out_dir``."""
    state = node_out_weights(edges, nodes_set).join(initial_ranks(nodes_set), ["graph_id", "id"])
    tables = {
        "matrix": transition_matrix(edges),
        "nodes": state.select("graph_id", "id", "out_weight", "dangling", "rank"),
        "mass": dangling_mass(edges, nodes_set),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    spark = edges.sparkSession
    return RankingInputs(**{name: spark.read.schema(table.schema).parquet(f"{out_dir}/{name}") for name, table in tables.items()})
