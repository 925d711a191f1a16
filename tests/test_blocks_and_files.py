"""Tile laws on the sample tables, and the whole job from edge-list files."""

import os

from pyspark.sql import functions as F

from linkrank.operators import blocks as B
from linkrank.operators import matrix as M
from linkrank.plans import jobs
from linkrank.plans.text_ranking import rank_edge_files


def _cells(df):
    return sorted((r.graph_id, r.src, r.dst, r.weight) for r in df.collect())


def _tiles(df):
    return sorted((r.graph_id, r.block_row, r.block_col, tuple(tuple(c) for c in r.cells)) for r in df.collect())


def test_tiles_explode_back_to_the_edge_table(spark, tables_dir):
    edges = jobs.load_edge_table(spark, tables_dir)
    sizes = B.valid_block_sizes(jobs.Tables(spark, tables_dir).graphs)
    tiles = B.block_matrix(edges, sizes)
    assert _cells(B.unblock_matrix(tiles)) == _cells(edges.join(sizes, "graph_id", "left_semi"))
    for r in tiles.collect():
        keys = [(c.row, c.col) for c in r.cells]
        assert keys == sorted(keys) and all(0 <= a < r.block_size and 0 <= b < r.block_size for a, b in keys)


def test_tile_transpose_laws(spark, tables_dir):
    edges = jobs.load_edge_table(spark, tables_dir)
    sizes = B.valid_block_sizes(jobs.Tables(spark, tables_dir).graphs)
    tiles = B.block_matrix(edges, sizes)
    assert _tiles(B.block_transpose(B.block_transpose(tiles))) == _tiles(tiles)
    assert _tiles(B.block_transpose(tiles)) == _tiles(B.block_matrix(M.transpose(edges), sizes))


def test_tiled_product_agrees_with_matvec(spark, tables_dir):
    got = jobs.block_matvec(spark, tables_dir).collect()
    mv = {(r.graph_id, r.id): r.value for r in jobs.matvec(spark, tables_dir).collect()}
    seen = set()
    for r in got:
        for p, v in enumerate(r["values"]):
            key = (r.graph_id, r.block * r.block_size + p)
            want = mv.get(key, 0.0)
            assert abs(v - want) <= 1e-12 * max(1.0, abs(want))
            if key in mv:
                seen.add(key)
    sizes = {r.graph_id for r in B.valid_block_sizes(jobs.Tables(spark, tables_dir).graphs).collect()}
    assert seen == {k for k in mv if k[0] in sizes}


def test_ranks_from_edge_files(spark, tmp_path):
    # A made-up two-graph catalog with edge files in graph folders.
    files = {
        1: ["// weighted example", "0,1,1", "0,2,3", "1,2,2", "2,0,1", "2,3,1", "2,3,9", "2,3,1"],
        2: ["0,1,1", "1,0,1", "0,5,1"],
    }
    for gid, lines in files.items():
        d = tmp_path / "edges" / f"graph_id={gid}"
        os.makedirs(d)
        (d / "part-0.txt").write_text("\n".join(lines) + "\n")
    nodes = spark.createDataFrame(
        [(1, i, None) for i in range(4)] + [(2, i, None) for i in range(2)],
        "graph_id bigint, node_id bigint, label string",
    )
    graphs = spark.createDataFrame(
        [(1, "w", "dense", 0.85, 100, 1e-6, 3, 2, None), (2, "bad", "dense", 1.5, 100, 1e-6, 3, 2, None)],
        "graph_id bigint, name string, id_scheme string, alpha double, max_iter int, tol double, "
        "check_every int, block_size int, created_at timestamp_ntz",
    )
    out = rank_edge_files(spark, str(tmp_path / "edges"), nodes, graphs, str(tmp_path / "out"))
    ranks = {r.id: r.rank for r in out.ranks.where(F.col("graph_id") == 1).collect()}
    exact = [1429 / 5818, 1651 / 11636, 4269 / 11636, 1429 / 5818]
    assert sum(abs(ranks[i] - exact[i]) for i in range(4)) < 1e-5
    assert [r.graph_id for r in out.ranks.select("graph_id").distinct().collect()] == [1]
    assert [(r.graph_id, r.problem) for r in out.rejected_graphs.collect()] == [(2, "alpha")]
    assert [r.reason for r in out.quarantine.collect()] == ["unknown_endpoint"]
