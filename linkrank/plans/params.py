"""Validation of each catalog graph's ranking parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_graph_params(graphs: DataFrame) -> DataFrame:
    """``graph_id, valid, problem``: the first failing check, in a fixed order.

    Checks: ``alpha`` in [0, 1] and not NaN; ``max_iter``, ``check_every`` and
    ``block_size`` at least 1; ``tol`` null (a fixed number of steps) or a number above 0.
    """
    alpha_bad = F.col("alpha").isNull() | F.isnan("alpha") | (F.col("alpha") < 0) | (F.col("alpha") > 1)
    problem = (
        F.when(alpha_bad, F.lit("alpha"))
        .when(F.col("max_iter").isNull() | (F.col("max_iter") < 1), F.lit("max_iter"))
        .when(F.col("check_every").isNull() | (F.col("check_every") < 1), F.lit("check_every"))
        .when(F.col("block_size").isNull() | (F.col("block_size") < 1), F.lit("block_size"))
        .when(F.col("tol").isNotNull() & (F.isnan("tol") | (F.col("tol") <= 0)), F.lit("tol"))
    )
    return graphs.select(
        "graph_id", problem.isNull().alias("valid"), problem.alias("problem")
    )


def valid_rank_params(graphs: DataFrame) -> DataFrame:
    """Ranking parameters of the graphs that pass :func:`validate_graph_params`."""
    checked = validate_graph_params(graphs).where("valid").select("graph_id")
    return graphs.join(checked, "graph_id", "left_semi").select(
        "graph_id", "alpha", "max_iter", "tol", "check_every"
    )
