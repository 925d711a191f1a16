"""Outputs that jobs write, changed inputs, and restarts of versioned tables."""

import shutil

from linkrank.operators.edges import node_set
from linkrank.plans import jobs
from linkrank.plans.ingest import read_edge_table, run_edge_ingest, write_edge_table
from linkrank.plans.ranking_inputs import write_ranking_inputs
from linkrank.streaming.versions import Versions


def _edges(spark, rows):
    return spark.createDataFrame(rows, "graph_id bigint, src bigint, dst bigint, weight double")


def test_ranking_inputs_of_a_worked_graph(spark, tmp_path):
    edges = _edges(spark, [(1, 0, 1, 3.0), (1, 0, 2, -1.0), (1, 1, 0, 0.0)])
    nodes = spark.createDataFrame([(1, 0), (1, 1), (1, 2), (1, 3)], "graph_id bigint, id bigint")
    inputs = write_ranking_inputs(edges, nodes, str(tmp_path / "inputs"))
    assert sorted(map(tuple, inputs.matrix.select("src", "dst", "weight").collect())) == [(0, 1, 0.75), (0, 2, -0.25)]
    assert sorted(map(tuple, inputs.nodes.select("id", "out_weight", "dangling", "rank").collect()), key=lambda r: r[0]) == [
        (0, 4.0, False, 0.25), (1, 0.0, True, 0.25), (2, None, True, 0.25), (3, None, True, 0.25),
    ]
    assert [tuple(r) for r in inputs.mass.collect()] == [(1, 3, 0.75)]


def test_prepare_graph_job(spark, tables_dir):
    state = jobs.prepare_graph(spark, tables_dir)
    assert state.columns == ["graph_id", "id", "out_weight", "dangling", "rank"]
    assert state.count() == jobs.initial_ranks(spark, tables_dir).count()


def test_input_without_a_good_line_gives_an_empty_edge_table(spark, tmp_path):
    lines = spark.createDataFrame([(1, "a/0.csv", 1, "src;dst;weight")], "graph_id bigint, file_path string, line_no bigint, value string")
    nodes = spark.createDataFrame([(1, 0)], "graph_id bigint, node_id bigint")
    tables = run_edge_ingest(lines, nodes, str(tmp_path / "out"))
    assert tables.edges.count() == 0 and tables.quarantine.count() == 1
    assert node_set(nodes).count() == 1


def test_small_graphs_get_one_file_each(spark, tmp_path):
    edges = _edges(spark, [(g, s, (s + 1) % 50, 1.0) for g in range(12) for s in range(50)])
    write_edge_table(edges.repartition(8), str(tmp_path / "edges"))
    assert len(list((tmp_path / "edges").rglob("part-*.parquet"))) == 12
    assert read_edge_table(spark, str(tmp_path / "edges")).count() == 600


def test_changed_tables_are_read_again(spark, tables_dir, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("edge_lines", "nodes", "graphs", "cell_updates"):
        shutil.copyfile(f"{tables_dir}/{name}.parquet", folder / f"{name}.parquet")
    before = jobs.initial_ranks(spark, str(folder)).count()
    kept = spark.read.parquet(f"{tables_dir}/nodes.parquet").filter("graph_id <= 2").toPandas()
    kept.to_parquet(folder / "nodes.parquet", coerce_timestamps="us")
    assert jobs.initial_ranks(spark, str(folder)).count() == kept.drop_duplicates(["graph_id", "node_id"]).shape[0] < before


def test_a_repeated_commit_may_read_what_it_replaces(spark, tmp_path):
    versions = Versions(spark, str(tmp_path / "table"))
    assert versions.latest() is None
    versions.commit(spark.range(5), 0)
    for _ in range(2):  # the second commit repeats a batch that was stopped after its commit
        versions.commit(versions.latest().union(spark.range(5, 7)).distinct(), 1)
    assert sorted(r.id for r in versions.latest().collect()) == list(range(7))
    versions.latest().write.parquet(str(tmp_path / "table" / "version-unfinished"))
    assert versions.latest().count() == 7


def test_an_empty_partitioned_version_can_be_read(spark, tmp_path):
    versions = Versions(spark, str(tmp_path / "table"))
    versions.commit(spark.range(0).selectExpr("id as graph_id", "id"), 0, partition_by=["graph_id"])
    assert versions.latest().count() == 0 and sorted(versions.latest().columns) == ["graph_id", "id"]
