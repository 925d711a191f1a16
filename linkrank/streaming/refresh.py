"""Keep ranks fresh while the cell update feed streams in.

After each micro-batch is merged (see :mod:`linkrank.streaming.cells`), the graphs it
touched are re-ranked on the current cell table, warm-started from their previous ranks
(uniform for a graph ranked for the first time).  Ranks are written as a new committed
version per batch, so a restarted job resumes from the last committed ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import initial_ranks, rank_params, run_pagerank
from .cells import VersionedCells, stream_cell_updates
from .versions import Versions


def stream_rank_refresh(
    spark: SparkSession,
    tables_root: str,
    edges: DataFrame,
    nodes_set: DataFrame,
    out_dir: str,
    tol: float = 1e-6,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the refresh stream to the end of the feed; returns the latest ranks."""
    versions = Versions(spark, f"{out_dir}/ranks")

    def on_batch(winners: DataFrame, batch_id: int, table: VersionedCells) -> None:
        touched = winners.select("graph_id").distinct()
        prev = versions.latest()
        fresh = initial_ranks(nodes_set.join(touched, "graph_id", "left_semi"))
        if prev is None:
            start = fresh
        else:
            before = prev.join(touched, "graph_id", "left_semi")
            start = before.unionByName(fresh.join(before.select("graph_id").distinct(), "graph_id", "left_anti"))
        params = rank_params(touched, tol=tol, check_every=1)
        run = run_pagerank(
            table.live_edges(), nodes_set, params, start=start.withColumnRenamed("rank", "value")
        )
        new = run.ranks.select("graph_id", "id", "rank")
        merged = new if prev is None else prev.join(touched, "graph_id", "left_anti").unionByName(new)
        versions.commit(merged, batch_id)

    stream_cell_updates(
        spark, tables_root, edges, nodes_set, f"{out_dir}/cells", on_batch=on_batch, files_per_batch=files_per_batch
    )
    latest = versions.latest()
    if latest is None:
        return nodes_set.limit(0).select("graph_id", "id", F.lit(0.0).alias("rank"))
    return latest
