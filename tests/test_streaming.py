"""Streaming jobs: several micro-batches, late and redelivered rows, restart, refresh accuracy."""

import numpy as np
import pandas as pd
import pytest

from linkrank.operators import edges as E
from linkrank.operators import updates as U
from linkrank.sources.tables import read_table
from linkrank.streaming.cells import VersionedCells, stream_cell_updates, stream_edge_lines
from linkrank.streaming.refresh import stream_rank_refresh


def _split_table(spark, tables_dir, name, out_root, parts, order_col):
    """Copy a table into a folder of several files, in ``order_col`` order."""
    pdf = read_table(spark, tables_dir, name).toPandas().sort_values(order_col, kind="stable")
    folder = f"{out_root}/{name}.parquet"
    chunks = np.array_split(np.arange(len(pdf)), parts)
    for i, idx in enumerate(chunks):
        spark.createDataFrame(pdf.iloc[idx], schema=read_table(spark, tables_dir, name).schema).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{folder}/part={i:03d}")
    return folder


@pytest.fixture(scope="module")
def base(spark, tables_dir):
    t_nodes = read_table(spark, tables_dir, "nodes")
    lines = read_table(spark, tables_dir, "edge_lines")
    return E.node_set(t_nodes).cache(), E.load_edge_table(lines, t_nodes).cache()


def _rows(df):
    return sorted((r.graph_id, r.src, r.dst, r.weight) for r in df.collect())


def test_updates_in_many_batches_equal_the_batch_merge(spark, tables_dir, base, tmp_path):
    nodes, edges = base
    root = str(tmp_path / "feed")
    folder = _split_table(spark, tables_dir, "cell_updates", root, 5, "ingest_time")
    feed = spark.read.parquet(folder).drop("part")
    want = _rows(U.merge_cell_updates(edges, feed, nodes))
    out = str(tmp_path / "out")
    table = stream_cell_updates(spark, root, edges, nodes, out, files_per_batch=1)
    assert spark.read.parquet(f"{table.table_dir}/_commits").count() >= 5
    assert _rows(table.live_edges()) == want
    # Running again on the same checkpoint consumes nothing new and changes nothing.
    again = stream_cell_updates(spark, root, edges, nodes, out, files_per_batch=1)
    assert _rows(again.live_edges()) == want


def test_batches_write_their_own_cells_and_may_be_repeated(spark, tmp_path):
    cell = "graph_id long, src long, dst long, weight double, deleted boolean, at long"
    table = VersionedCells(spark, str(tmp_path / "cells"), ["at"])
    assert table.latest() is None
    table.merge(spark.createDataFrame([(1, 0, i, 0.0, False, 0) for i in range(50)], cell), -1)
    want = {i: (0.0, False, 0) for i in range(50)}
    # The third batch is late, and the last one is merged twice, as after a stop.
    batches = [[(3, 1.0, False, 5), (60, 1.0, False, 5)], [(4, None, True, 7)], [(3, 2.0, False, 4), (4, 2.0, False, 6)], [(5, 3.0, False, 8)]]
    for n, batch in [*enumerate(batches), (3, batches[3])]:
        table.merge(spark.createDataFrame([(1, 0, *row) for row in batch], cell), n)
        for dst, *row in batch:
            want[dst] = max(want.get(dst, (None, None, -1)), tuple(row), key=lambda r: r[2])
        assert {r.dst: (r.weight, r.deleted, r.at) for r in table.latest().collect()} == want
        assert table.runs()[-1].rows == 50
    assert [r.last for r in table.runs()][0] == 3 and table.live_edges().count() == 50
    table.merge(spark.createDataFrame([(1, 1, i, 0.0, False, 9) for i in range(60)], cell), 4)
    assert [(r.first, r.last, r.rows) for r in table.runs()] == [(-1, 4, 111)]


def test_edge_lines_in_many_batches_equal_the_batch_ingest(spark, tables_dir, base, tmp_path):
    nodes, edges = base
    root = str(tmp_path / "lines")
    # Arrival order differs from file order: the newest files arrive first.
    pdf = read_table(spark, tables_dir, "edge_lines").toPandas()
    pdf = pdf.sort_values(["file_path", "line_no"], ascending=False)
    schema = read_table(spark, tables_dir, "edge_lines").schema
    for i, idx in enumerate(np.array_split(np.arange(len(pdf)), 4)):
        spark.createDataFrame(pdf.iloc[idx], schema=schema).coalesce(1).write.parquet(f"{root}/edge_lines.parquet/part={i}")
    got = stream_edge_lines(spark, root, nodes, str(tmp_path / "out"), files_per_batch=1)
    assert _rows(got) == _rows(edges)


def _fixed_point(cells: pd.DataFrame, ids: list[int], alpha=0.85):
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = cells.assign(a=cells.weight.abs()).groupby("src")["a"].sum()
    p = np.zeros((n, n))
    for r in cells.itertuples():
        o = out[r.src]
        if o > 0:
            p[pos[r.src], pos[r.dst]] += r.weight / o
    dangling = np.array([out.get(v, 0.0) == 0 for v in ids])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nr = alpha * (p.T @ r) + (alpha * r[dangling].sum() + 1 - alpha) / n
        if np.abs(nr - r).sum() < 1e-15:
            r = nr
            break
        r = nr
    return dict(zip(ids, r))


def test_refresh_lands_near_the_fixed_point(spark, tables_dir, base, tmp_path):
    nodes, edges = base
    root = str(tmp_path / "feed")
    folder = _split_table(spark, tables_dir, "cell_updates", root, 2, "ingest_time")
    feed = spark.read.parquet(folder).drop("part")
    merged = U.merge_cell_updates(edges, feed, nodes).toPandas()
    touched = {r.graph_id for r in U.updated_graphs(feed, nodes).collect()}
    ranks = stream_rank_refresh(spark, root, edges, nodes, str(tmp_path / "out"), files_per_batch=1).toPandas()
    ns = nodes.toPandas()
    assert set(ranks.graph_id) == touched
    for gid in touched:
        ids = sorted(ns.loc[ns.graph_id == gid, "id"])
        fp = _fixed_point(merged[merged.graph_id == gid], ids)
        got = ranks[ranks.graph_id == gid].set_index("id")["rank"]
        assert sorted(got.index) == ids
        assert sum(abs(got[i] - fp[i]) for i in ids) <= 1e-5
