"""The weights that every edge cell had, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["graph_id", "src", "dst"]


def edge_history(edges: DataFrame, valid: DataFrame) -> DataFrame:
    """``graph_id, src, dst, version, weight, valid_from, valid_to``, one row per unbroken period.

    ``edges`` hold from the start (null ``valid_from``); ``valid`` are the updates of
    :func:`linkrank.operators.updates.valid_updates`.  An upsert sets the weight from its
    ``event_time`` on, a delete ends the cell, and of equal times the greatest ``update_id``
    counts.  ``valid_to`` is exclusive, and null for what still holds.  Updates that change
    nothing start no new period.  Cells without updates are not shuffled with the others.
    """
    last = F.max_by(F.struct(F.when(F.col("op") == "upsert", F.col("weight")).alias("weight")), "update_id")
    changes = valid.groupBy(*CELL, F.col("event_time").alias("valid_from")).agg(last.alias("set")).select(*CELL, "valid_from", "set.weight")
    start = edges.select(*CELL, F.lit(None).cast("timestamp_ntz").alias("valid_from"), "weight")
    touched = changes.select(*CELL).distinct()
    in_time = Window.partitionBy(*CELL).orderBy(F.col("valid_from").asc_nulls_first())
    periods = (
        start.join(touched, CELL, "left_semi")
        .unionByName(changes)
        .withColumn("_before", F.lag("weight").over(in_time))
        .where(~F.col("weight").eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.lead("valid_from").over(in_time))
        .where("weight is not null")
        .withColumn("version", F.row_number().over(in_time))
    )
    unchanged = start.join(touched, CELL, "left_anti").withColumn("valid_to", F.lit(None).cast("timestamp_ntz")).withColumn("version", F.lit(1))
    columns = [*CELL, "version", "weight", "valid_from", "valid_to"]
    return periods.select(columns).unionByName(unchanged.select(columns))
