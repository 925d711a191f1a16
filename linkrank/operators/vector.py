"""Sparse vector operators, per graph.

A vector is a table ``graph_id, id, value``; an id that is not stored means 0.  The
``vectors`` table holds several vectors per graph, told apart by ``role``.  All
element-wise operators are joins or partial aggregations on ``(graph_id, id)``;
reductions are per-graph aggregations, which combine map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _no_negative_zero(c: Column) -> Column:
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def vector_of(vectors: DataFrame, role: str, keep_nulls: bool = False) -> DataFrame:
    """The vector of ``role``: one row per stored id, repeated rows once, -0.0 read as 0.

    Rows with a null value are dropped unless ``keep_nulls``.
    """
    v = vectors.where(F.col("role") == role)
    if not keep_nulls:
        v = v.where(F.col("value").isNotNull())
    return v.groupBy("graph_id", "id").agg(_no_negative_zero(F.max("value")).alias("value"))


def graphs_with_roles(vectors: DataFrame, *roles: str) -> DataFrame:
    """Distinct ``graph_id`` with a row of any of ``roles`` (all roles when none given)."""
    v = vectors.where(F.col("role").isin(*roles)) if roles else vectors
    return v.select("graph_id").distinct()


def constant_vector(nodes_set: DataFrame, c: float = 1.0) -> DataFrame:
    """The value ``c`` at every node of every graph."""
    return nodes_set.select("graph_id", "id", F.lit(float(c)).alias("value"))


def vector_set(x: DataFrame, y: DataFrame) -> DataFrame:
    """Entries of ``y`` overwrite or insert into ``x``; stored zeros are kept."""
    yv = y.select("graph_id", "id", F.col("value").alias("_y"))
    xv = x.select("graph_id", "id", F.col("value").alias("_x"))
    return xv.join(yv, ["graph_id", "id"], "full").select(
        "graph_id", "id", F.when(F.col("_y").isNotNull(), F.col("_y")).otherwise(F.col("_x")).alias("value")
    )


def vector_add(x: DataFrame, y: DataFrame) -> DataFrame:
    """``x + y`` at every id stored in either; results of 0 are kept."""
    both = x.select("graph_id", "id", "value").unionByName(y.select("graph_id", "id", "value"))
    return both.groupBy("graph_id", "id").agg(_no_negative_zero(F.sum("value")).alias("value"))


def vector_scale(x: DataFrame, factor: float) -> DataFrame:
    """``factor * x`` at every stored id."""
    return x.select("graph_id", "id", _no_negative_zero(F.col("value") * F.lit(float(factor))).alias("value"))


def vector_subtract(x: DataFrame, y: DataFrame) -> DataFrame:
    """``x - y`` at every id stored in either; results of 0 are kept."""
    neg = y.select("graph_id", "id", (-F.col("value")).alias("value"))
    return vector_add(x, neg)


def vector_abs(x: DataFrame) -> DataFrame:
    """``|x|`` at every stored id (never -0.0)."""
    return x.select("graph_id", "id", _no_negative_zero(F.abs("value")).alias("value"))


def vector_compact(x: DataFrame) -> DataFrame:
    """Drop stored zeros (0.0 and -0.0)."""
    return x.where(F.col("value") != 0)


def vector_norm1(x: DataFrame, graphs: DataFrame) -> DataFrame:
    """``sum |x|`` per graph of ``graphs``; 0 when the graph stores nothing."""
    sums = x.groupBy("graph_id").agg(F.sum(F.abs("value")).alias("_n"))
    return graphs.join(sums, "graph_id", "left").select(
        "graph_id", F.coalesce(F.col("_n"), F.lit(0.0)).alias("norm1")
    )


def vector_dot(x: DataFrame, y: DataFrame, graphs: DataFrame) -> DataFrame:
    """``sum x * y`` over ids stored in both, per graph of ``graphs``; 0 when none."""
    yv = y.select("graph_id", "id", F.col("value").alias("_y"))
    sums = (
        x.join(yv, ["graph_id", "id"])
        .groupBy("graph_id")
        .agg(F.sum(F.col("value") * F.col("_y")).alias("_d"))
    )
    return graphs.join(sums, "graph_id", "left").select(
        "graph_id", _no_negative_zero(F.coalesce(F.col("_d"), F.lit(0.0))).alias("dot")
    )


def l1_distance(x: DataFrame, y: DataFrame, graphs: DataFrame) -> DataFrame:
    """``sum |x - y|`` over ids stored in either, per graph of ``graphs``."""
    diff = vector_subtract(x, y).groupBy("graph_id").agg(F.sum(F.abs("value")).alias("_r"))
    return graphs.join(diff, "graph_id", "left").select(
        "graph_id", F.coalesce(F.col("_r"), F.lit(0.0)).alias("residual")
    )


def zero_indicator(x: DataFrame, nodes_set: DataFrame, graphs: DataFrame) -> DataFrame:
    """1.0 at every node of ``graphs`` whose entry is 0, stored or absent."""
    nonzero = x.where(F.col("value") != 0).select("graph_id", "id")
    return (
        nodes_set.join(graphs, "graph_id", "left_semi")
        .join(nonzero, ["graph_id", "id"], "left_anti")
        .select("graph_id", "id", F.lit(1.0).alias("value"))
    )


def floor_div(a: str, b: str) -> Column:
    """SQL expressions ``a`` divided by ``b``, rounded down, exact on 64-bit integers.

    Spark's ``div`` truncates toward zero and never goes through a double, so ids above
    2^53 stay exact; negative non-multiples step down by one.
    """
    return F.expr(
        f"CASE WHEN ({a}) < 0 AND pmod({a}, {b}) != 0 THEN ({a}) div ({b}) - 1 ELSE ({a}) div ({b}) END"
    )


def floor_mod(a: str, b: str) -> Column:
    """Remainder matching :func:`floor_div`, in ``0 .. b-1``."""
    return F.expr(f"pmod({a}, {b})")


def block_vector(x: DataFrame, block_size: int | str) -> DataFrame:
    """Hold a vector as zero-filled slices of ``block_size`` positions keyed by block.

    ``block_size`` is an integer or the name of a per-row column.  Each slice is built
    from at most ``block_size`` entries of one block, so no group is unbounded.
    """
    b = str(block_size)
    keyed = x.select(
        "graph_id",
        F.expr(b).cast("int").alias("block_size"),
        floor_div("id", b).alias("block"),
        floor_mod("id", b).cast("int").alias("pos"),
        "value",
    )
    slices = keyed.groupBy("graph_id", "block_size", "block").agg(
        F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("_entries")
    )
    # Each entry comes after the zeros between it and the entry before, so filling a slice
    # takes time in proportion to its length.
    zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
    before = lambda i: F.coalesce(F.get("_entries", i - 1)["pos"], F.lit(-1))
    filled = F.transform(
        "_entries",
        lambda e, i: F.concat(zeros(e["pos"] - before(i) - 1), F.array(F.coalesce(e["value"], F.lit(0.0)))),
    )
    last = F.element_at("_entries", -1)["pos"]
    return slices.select(
        "graph_id",
        "block_size",
        "block",
        F.concat(F.flatten(filled), zeros(F.col("block_size") - 1 - last)).alias("values"),
    )


def unfold_vector(blocks: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Flatten slices back to ``(id, value)``, keeping positions that are nodes of the graph."""
    flat = blocks.select(
        "graph_id",
        "block",
        "block_size",
        F.posexplode("values").alias("pos", "value"),
    ).select(
        "graph_id",
        (F.col("block") * F.col("block_size") + F.col("pos")).alias("id"),
        "value",
    )
    return flat.join(nodes_set, ["graph_id", "id"], "left_semi")
