"""Square tilings of a graph's matrix (blocked form).

A tile ``(block_row, block_col)`` of size ``b`` holds the cells with
``src div b = block_row`` and ``dst div b = block_col`` (division rounds down and is
exact on 64-bit ids).  Tiles are rows ``graph_id, block_size, block_row, block_col,
cells`` with ``cells`` an array of ``(row, col, weight)`` sorted by row then col; empty
tiles are absent.  A tile holds at most ``b * b`` cells, so the block size bounds the
largest group.  PageRank does not need tiles; they serve exchange and inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .matrix import matvec
from .vector import block_vector, floor_div, floor_mod

CELL = "struct<row:int,col:int,weight:double>"


def valid_block_sizes(graphs: DataFrame) -> DataFrame:
    """``graph_id, block_size`` of catalog graphs whose block size is at least 1."""
    return graphs.where(F.col("block_size") >= 1).select("graph_id", "block_size")


def assign_blocks(edges: DataFrame, block_sizes: DataFrame) -> DataFrame:
    """Each cell with its tile address and offsets, for graphs in ``block_sizes``."""
    joined = edges.join(block_sizes, "graph_id")
    return joined.select(
        "graph_id",
        "src",
        "dst",
        "weight",
        floor_div("src", "block_size").alias("block_row"),
        floor_div("dst", "block_size").alias("block_col"),
        floor_mod("src", "block_size").cast("int").alias("row"),
        floor_mod("dst", "block_size").cast("int").alias("col"),
        "block_size",
    )


def block_matrix(edges: DataFrame, block_sizes: DataFrame) -> DataFrame:
    """Group each graph's cells into non-empty tiles with sorted cells."""
    cells = assign_blocks(edges, block_sizes)
    return cells.groupBy("graph_id", "block_size", "block_row", "block_col").agg(
        F.sort_array(F.collect_list(F.struct("row", "col", "weight"))).alias("cells")
    ).select("graph_id", F.col("block_size").cast("int"), "block_row", "block_col", "cells")


def tile_occupancy(edges: DataFrame, block_sizes: DataFrame) -> DataFrame:
    """Per graph: number of tiles, cells, cells in the fullest tile and mean per tile.

    Counts come from a partial aggregation of cell addresses; no tile is materialised.
    """
    per_tile = (
        assign_blocks(edges, block_sizes)
        .groupBy("graph_id", "block_size", "block_row", "block_col")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_tile.groupBy("graph_id", "block_size").agg(
        F.count(F.lit(1)).alias("tiles"),
        F.sum("n").alias("cells"),
        F.max("n").alias("max_cells"),
        (F.sum("n") / F.count(F.lit(1))).alias("mean_cells"),
    ).select(
        "graph_id", F.col("block_size").cast("int"), "tiles", "cells", "max_cells", "mean_cells"
    )


def block_transpose(tiles: DataFrame) -> DataFrame:
    """Mirror each tile's address and swap row and column of its cells (re-sorted)."""
    return tiles.select(
        "graph_id",
        "block_size",
        F.col("block_col").alias("block_row"),
        F.col("block_row").alias("block_col"),
        F.sort_array(
            F.transform(
                "cells",
                lambda c: F.struct(
                    c["col"].alias("row"), c["row"].alias("col"), c["weight"].alias("weight")
                ),
            )
        ).alias("cells"),
    )


def unblock_matrix(tiles: DataFrame) -> DataFrame:
    """Explode tiles back to an edge table ``graph_id, src, dst, weight``."""
    return tiles.select(
        "graph_id", "block_size", "block_row", "block_col", F.explode("cells").alias("c")
    ).select(
        "graph_id",
        (F.col("block_row") * F.col("block_size") + F.col("c.row")).alias("src"),
        (F.col("block_col") * F.col("block_size") + F.col("c.col")).alias("dst"),
        F.col("c.weight").alias("weight"),
    )


def block_matvec(edges: DataFrame, block_sizes: DataFrame, x: DataFrame) -> DataFrame:
    """``y = M x`` as zero-filled slices of each graph's block size.

    The product is taken on the cells, so no tile is built for it.
    """
    return block_vector(matvec(edges, x).join(block_sizes, "graph_id"), "block_size")
