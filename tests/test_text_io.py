"""Text edge files: exact line numbers across splits, and exact export round trips."""

import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators import edges as E
from linkrank.plans.export import export_edge_lines, write_rank_lines
from linkrank.sources.text import read_edge_text


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_line_numbers_are_exact_across_splits(spark, tmp_path):
    base = tmp_path / "edges" / "graph_id=5"
    a = [f"{i},{i + 1},{i % 7}.5" for i in range(3000)]
    b = ["// header", "", "1,2,3", "1,2,4"]
    _write(str(base / "part-a.txt"), a)
    _write(str(base / "part-b.txt"), b)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_edge_text(spark, str(tmp_path / "edges")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_path), {})[r.line_no] = r.value
        assert r.graph_id == 5
    assert by_file["part-a.txt"] == {i + 1: v for i, v in enumerate(a)}
    assert by_file["part-b.txt"] == {i + 1: v for i, v in enumerate(b)}


def test_text_and_table_inputs_give_the_same_edges(spark, tmp_path):
    lines = ["// made-up edge list for the test", "0,1,2", "0,1,5", "1,0,1e-3", "bad line", "2,0,NaN"]
    _write(str(tmp_path / "g" / "graph_id=3" / "f.txt"), lines)
    text = read_edge_text(spark, str(tmp_path / "g"))
    nodes = spark.createDataFrame([(3, i, None) for i in range(3)], "graph_id bigint, node_id bigint, label string")
    got = sorted((r.src, r.dst, r.weight) for r in E.load_edge_table(text, nodes).collect())
    assert got == [(0, 1, 5.0), (1, 0, 0.001)]
    reasons = sorted(r.reason for r in E.quarantine_edge_lines(text, nodes).collect())
    assert reasons == ["malformed", "non_finite"]


def test_exported_edge_lines_parse_back_exactly(spark, tmp_path):
    weights = [0.1, 1 / 3, 2.5e-300, 1e22, -7.0, 0.0, 123456789.123456789]
    cells = spark.createDataFrame(
        [(9, i, i + 1, w) for i, w in enumerate(weights)] + [(4, 2**62, -(2**62), 1.5)],
        "graph_id bigint, src bigint, dst bigint, weight double",
    )
    out = str(tmp_path / "export")
    export_edge_lines(cells, out).collect()
    back = E.parse_edges(read_edge_text(spark, out))
    got = sorted((r.graph_id, r.src, r.dst, r.weight) for r in back.collect())
    want = sorted((r.graph_id, r.src, r.dst, r.weight) for r in cells.collect())
    assert got == want
    assert sorted(n for n in os.listdir(out) if n.startswith("graph_id=")) == ["graph_id=4", "graph_id=9"]


def test_rank_lines_read_back_exactly(spark, tmp_path):
    ranks = spark.createDataFrame(
        [(1, 0, 0.1), (1, 1, 1 / 3), (2, 5, 1e-12), (2, 2**60, 0.9999999999999999)],
        "graph_id bigint, id bigint, rank double",
    )
    lines = write_rank_lines(ranks, str(tmp_path / "ranks")).collect()
    parsed = set()
    for r in lines:
        assert r.line.startswith("(") and r.line.endswith(")") and " " not in r.line
        i, v = r.line[1:-1].split(",")
        parsed.add((r.graph_id, int(i), float(v)))
        assert r.line.isascii()
    assert parsed == {(r.graph_id, r.id, r.rank) for r in ranks.collect()}


@pytest.mark.parametrize("value", ["0,1,2\r", "0,1,2\n"])
def test_line_breaks_inside_a_value_do_not_parse(spark, value):
    df = spark.createDataFrame([(1, "p", 1, value)], "graph_id bigint, file_path string, line_no bigint, value string")
    assert E.classify_lines(df).collect()[0].outcome == "malformed"
