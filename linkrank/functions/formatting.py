"""Text renderings of edges and ranks that read back to the same numbers.

Spark's cast from double to string prints enough digits to identify the double
exactly (``0.1``, ``1.0E-5``, ``2.5E10``), and the edge-line parser accepts that
form, so writing and re-reading is an exact round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_double_text(x: Column) -> Column:
    """Decimal or scientific text of a finite double that parses back to the same value."""
    return x.cast("string")


def edge_line_text(src: Column, dst: Column, weight: Column) -> Column:
    """``src,dst,weight`` with base-10 ids and no spaces."""
    return F.concat_ws(",", src.cast("string"), dst.cast("string"), exact_double_text(weight))


def rank_line_text(node_id: Column, rank: Column) -> Column:
    """``(id,rank)`` with no spaces."""
    return F.concat(F.lit("("), node_id.cast("string"), F.lit(","), exact_double_text(rank), F.lit(")"))
