"""Streaming upserts into a cell table.

A source table is read as a file stream; each micro-batch is merged into the current
cell table in ``foreachBatch``.  Every cell carries the version that put it there
(file order for edge lines, ``(event_time, update_id)`` for updates), and a merge keeps
the greater version per cell, so:

* a late row never overrides a newer one already applied;
* replaying a batch, or a redelivered update, changes nothing (the merge is idempotent);
* deletes are kept as tombstones, so an older upsert arriving later cannot revive a cell.

A batch writes its own cells only (see :class:`VersionedCells`), so its cost follows its size and not
that of the table.  Together with the stream's checkpoint this gives restart without loss or
double apply.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ..operators.edges import classify_lines, keep_known_endpoints
from ..functions.parsing import MALFORMED, NON_FINITE, PARSED, UNKNOWN_ENDPOINT
from ..operators.updates import classify_updates
from ..session import reliable_checkpoint
from ..sources.tables import SCHEMAS, table_path

CELL_KEY = ["graph_id", "src", "dst"]
# A run holds the batches from ``first`` to ``last``.
RUN = "first long, last long, at long, folder string, rows long, schema string"


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over table ``name`` under ``root`` (single file or folder form).

    ``files_per_batch`` caps the files taken per micro-batch (all available when None).
    """
    path = table_path(root, name)
    schema = SCHEMAS[name]
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


class VersionedCells:
    """Cell table ``graph_id, src, dst, weight, deleted, version...``, kept as runs of merged batches.

    A batch is a run of its own at first.  It is then merged with the runs before it for as long as
    these hold no more rows than it has by then.  Every run thus holds more rows than all later
    ones together: there are few of them, and a row is rewritten only as often as the table doubles.
    Readers take the row of greatest version of each cell among all runs.

    A run counts once a commit row names its folder; rows are only ever added, so readers keep what
    they see, and a stop leaves nothing half done.
    """

    def __init__(self, spark: SparkSession, table_dir: str, version_cols: list[str]):
        self.spark = spark
        self.table_dir = table_dir
        self.version_cols = version_cols

    def runs(self, before: int | None = None) -> list[Row]:
        """Committed runs that together hold each batch (numbered below ``before``) once, newest first."""
        try:
            commits = self.spark.read.schema(RUN).parquet(f"{self.table_dir}/_commits").collect()
        except AnalysisException:
            return []
        found = []
        for run in sorted(commits, key=lambda run: (-run.last, run.first, -run.at)):
            if before is None or run.last < before:
                found.append(run)
                before = run.first
        return found

    def merge(self, incoming: DataFrame, batch: int) -> None:
        """Add the cells of a batch.  A batch repeated after a stop takes the place of its first try."""
        earlier = self.runs(before=batch)
        merged = [self._commit(incoming, batch, batch)]
        rows = merged[0].rows
        for run in earlier:
            if run.rows > rows:
                break
            merged.append(run)
            rows += run.rows
        if len(merged) > 1:
            self._commit(self._newest(merged), merged[-1].first, batch)

    def latest(self) -> DataFrame | None:
        """The row of greatest version of every cell, None before the first batch."""
        runs = self.runs()
        return self._newest(runs) if runs else None

    def _commit(self, cells: DataFrame, first: int, last: int) -> Row:
        folder = f"run-{uuid.uuid4().hex}"
        cells.write.parquet(f"{self.table_dir}/{folder}")
        rows = self.spark.read.schema(cells.schema).parquet(f"{self.table_dir}/{folder}").count()
        run = self.spark.createDataFrame([(first, last, time.time_ns(), folder, rows, cells.schema.json())], RUN)
        run.coalesce(1).write.mode("append").parquet(f"{self.table_dir}/_commits")
        return run.first()

    def _newest(self, runs: list[Row]) -> DataFrame:
        cells = None
        for run in runs:
            rows = self.spark.read.schema(StructType.fromJson(json.loads(run.schema))).parquet(f"{self.table_dir}/{run.folder}")
            cells = rows if cells is None else cells.unionByName(rows)
        if len(runs) == 1:
            return cells
        cols = [c for c in cells.columns if c not in CELL_KEY]
        newest = F.max_by(F.struct(*cols), F.struct(*self.version_cols))
        return cells.groupBy(*CELL_KEY).agg(newest.alias("_w")).select(*CELL_KEY, *[F.col(f"_w.{c}").alias(c) for c in cols])

    def live_edges(self) -> DataFrame:
        latest = self.latest()
        if latest is None:
            return self.spark.createDataFrame([], "graph_id long, src long, dst long, weight double")
        return latest.where(~F.col("deleted")).select(*CELL_KEY, "weight")


def _run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_edge_lines(
    spark: SparkSession, tables_root: str, nodes_set: DataFrame, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest edge-list lines as a stream; the final table equals the batch ingest.

    Last-wins is by file order (``file_path``, ``line_no``), never by arrival.  Bad lines
    and unknown endpoints are quarantined per batch under ``<out_dir>/quarantine``.
    """
    table = VersionedCells(spark, f"{out_dir}/cells", ["file_path", "line_no"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch)
        parsed = classified.where(F.col("outcome") == PARSED)
        winners = parsed.groupBy(*CELL_KEY).agg(
            F.max_by(F.struct("weight", "file_path", "line_no"), F.struct("file_path", "line_no")).alias("_w")
        ).select(*CELL_KEY, "_w.weight", "_w.file_path", "_w.line_no")
        known = keep_known_endpoints(winners, nodes_set)
        bad_text = classified.where(F.col("outcome").isin(MALFORMED, NON_FINITE)).select(
            "graph_id", "file_path", "line_no", "value", F.col("outcome").alias("reason")
        )
        unknown = parsed.join(
            winners.join(known.select(*CELL_KEY), CELL_KEY, "left_anti").select(*CELL_KEY), CELL_KEY, "left_semi"
        ).select("graph_id", "file_path", "line_no", "value", F.lit(UNKNOWN_ENDPOINT).alias("reason"))
        bad_text.unionByName(unknown).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch={batch_id}"
        )
        table.merge(known.withColumn("deleted", F.lit(False)), batch_id)

    _run_stream(stream_table(spark, tables_root, "edge_lines", files_per_batch), handle, f"{out_dir}/_stream")
    return table.live_edges()


def seed_update_table(table: VersionedCells, edges: DataFrame) -> None:
    """Start an update-driven cell table from a loaded edge table (lowest version)."""
    if table.latest() is None:
        seeded = edges.select(
            *CELL_KEY,
            "weight",
            F.lit(False).alias("deleted"),
            F.lit(None).cast("timestamp_ntz").alias("event_time"),
            F.lit(None).cast("bigint").alias("update_id"),
        )
        table.merge(seeded, -1)


def batch_update_winners(batch: DataFrame, nodes_set: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deciding valid update per cell in one batch, and the batch's invalid updates."""
    classified = classify_updates(batch, nodes_set)
    valid = classified.where(F.col("reason").isNull())
    order = F.struct("event_time", "update_id")
    winners = valid.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("op_norm", "weight", "event_time", "update_id"), order).alias("_u")
    ).select(
        *CELL_KEY,
        F.when(F.col("_u.op_norm") == "upsert", F.col("_u.weight")).alias("weight"),
        (F.col("_u.op_norm") == "delete").alias("deleted"),
        "_u.event_time",
        "_u.update_id",
    )
    invalid = classified.where(F.col("reason").isNotNull()).select("update_id", "graph_id", "reason")
    return winners, invalid


def stream_cell_updates(
    spark: SparkSession,
    tables_root: str,
    edges: DataFrame,
    nodes_set: DataFrame,
    out_dir: str,
    on_batch: Callable[[DataFrame, int, VersionedCells], None] | None = None,
    files_per_batch: int | None = None,
) -> VersionedCells:
    """Apply the update feed as a stream on top of ``edges``; returns the cell table.

    ``on_batch(winners, batch_id, table)`` runs after each committed merge, e.g. to
    refresh ranks of the graphs the batch touched.
    """
    table = VersionedCells(spark, f"{out_dir}/cells", ["event_time", "update_id"])
    seed_update_table(table, edges)

    def handle(batch: DataFrame, batch_id: int) -> None:
        winners, invalid = batch_update_winners(batch, nodes_set)
        invalid.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        winners = reliable_checkpoint(winners)
        table.merge(winners, batch_id)
        if on_batch is not None:
            on_batch(winners, batch_id, table)

    _run_stream(stream_table(spark, tables_root, "cell_updates", files_per_batch), handle, f"{out_dir}/_stream")
    return table
