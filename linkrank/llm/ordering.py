"""Places of rows in one total order, without bringing a group of rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import stored


def with_places(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, counted from 0, in the order of the columns ``order`` (nulls first), and
    ``part``, the task that sorted the row.

    Tasks get ranges of the order, so rows that share its first columns are split as well, and
    only one count per task is summed up.  Rows equal in all of ``order`` get places in any
    order, but the same ones whenever the result is read.  ``rows`` is read twice.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the number of the task above its 33 lowest bits and counts the task's rows in them.
    ordered = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "ordered").withColumn("part", F.shiftright("_at", 33))
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.join(F.broadcast(before), "part").withColumn("place", place).drop("_at", "_before")
