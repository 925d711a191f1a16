"""Session-level helpers: reliable scratch storage, partition counts, per-graph joins.

Iterative jobs cut their lineage with reliable checkpoints.  The folder comes from
the session (``spark.checkpoint.dir``), which on a cluster must be shared storage
that survives the loss of an executor.  Only a local-mode session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Per-graph scalar tables (one row per graph) are broadcast when the number of graphs
# is at most this; above it only those of hot graphs are.
MAX_BROADCAST_GRAPHS = 1_000_000

# A key with fewer rows than this is never hot.
HOT_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, adopting ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for iterative and streaming jobs"
        )
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Only for one-off cuts: a checkpoint keeps the size estimate of the plan it came
    from, so a loop must use :class:`ScratchTables` instead.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class ScratchTables:
    """Parquet tables written under one run folder of the shared checkpoint root.

    Reading a written table back cuts the lineage like a checkpoint, but its size
    estimate comes from the files, so it does not compound across loop iterations.
    """

    def __init__(self, spark: SparkSession, label: str, run_dir: str | None = None):
        self.spark = spark
        self.run_dir = run_dir or new_run_dir(spark, label)
        self._seq = 0

    def put(self, df: DataFrame, name: str | None = None) -> DataFrame:
        if name is None:
            self._seq += 1
            name = f"t{self._seq:06d}"
        path = f"{self.run_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote under ``name`` and that nothing reads any more."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(f"{self.run_dir}/{name}")
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_per_graph(df: DataFrame, per_graph: DataFrame, graph_count: int, how: str = "inner") -> DataFrame:
    """Attach one-row-per-graph scalars to ``df`` on ``graph_id``.

    The per-graph side is broadcast when its row count (known to the caller) is at most
    ``MAX_BROADCAST_GRAPHS``.  Beyond that bound the rows of hot graphs still stay where
    they are, and only those of the others are shuffled by ``graph_id``.
    """
    if graph_count <= MAX_BROADCAST_GRAPHS:
        return df.join(F.broadcast(per_graph), "graph_id", how)
    return join_by_key(df, per_graph, ["graph_id"], how)


def join_by_key(
    rows: DataFrame, by_key: DataFrame, keys: list[str], how: str = "inner", counts: DataFrame | None = None
) -> DataFrame:
    """Join ``rows`` to the one row per key of ``by_key`` without sending a hot key to one task.

    A key is hot when it holds more than a quarter of an average task's rows, and at least
    ``HOT_ROWS``, so there are at most four hot keys per task.  Their side is broadcast and
    their rows are not shuffled; all other rows meet in a shuffle join.  ``counts`` (the keys
    and ``cells``, their number of rows) saves counting when the caller has it.
    ``how`` is inner, left or left_semi.
    """
    if counts is None:
        counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("cells"))
    share = F.sum("cells") / (4 * shuffle_partitions(rows.sparkSession))
    least = counts.agg(F.greatest(share, F.lit(float(HOT_ROWS)))).scalar()
    hot = F.broadcast(counts.where(F.col("cells") >= least).select(*keys))
    hot_side = F.broadcast(by_key.join(hot, keys, "left_semi"))
    in_place = rows.join(hot, keys, "left_semi").join(hot_side, keys, how)
    return rows.join(hot, keys, "left_anti").join(by_key, keys, how).unionByName(in_place)
