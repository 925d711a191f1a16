"""Edge-line classification and the ingest's last-wins and endpoint rules."""

from pyspark.sql import functions as F

from linkrank.operators import edges as E
from linkrank.session import ScratchTables


def _lines(spark, values, graph_id=1, path="/in/a.txt"):
    rows = [(graph_id, path, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "graph_id bigint, file_path string, line_no bigint, value string")


def _outcomes(spark, values):
    got = E.classify_lines(_lines(spark, values)).orderBy("line_no").collect()
    return [(r.outcome, r.src, r.dst, r.weight) for r in got]


def test_comments_and_blanks(spark):
    got = _outcomes(spark, ["// note", "   // note", "\t// note", "", "   ", "\t \r", "0,1,2 // note"])
    assert [g[0] for g in got] == ["comment", "comment", "comment", "blank", "blank", "blank", "malformed"]


def test_numbers(spark):
    got = _outcomes(spark, ["0,1,1e3", "0,1,2,extra", "0, 1, 2", "0,1,2.50E-2", "-5,7,-0.5", "0,1,.5", "0,1,0"])
    assert got == [
        ("parsed", 0, 1, 1000.0),
        ("parsed", 0, 1, 2.0),
        ("parsed", 0, 1, 2.0),
        ("parsed", 0, 1, 0.025),
        ("parsed", -5, 7, -0.5),
        ("parsed", 0, 1, 0.5),
        ("parsed", 0, 1, 0.0),
    ]


def test_bad_lines(spark):
    bad = ["0,1", "src,dst,weight", "1.5,2,1", "0;1;2", "0,,1", "0,1,abc", "+1,2,3", "99999999999999999999,1,1", "0,1,2x"]
    assert [g[0] for g in _outcomes(spark, bad)] == ["malformed"] * len(bad)


def test_non_finite(spark):
    got = _outcomes(spark, ["0,1,NaN", "0,1,-Infinity", "0,1,inf", "x,1,NaN"])
    assert [g[0] for g in got] == ["non_finite", "non_finite", "non_finite", "malformed"]


def test_last_line_in_file_order_wins_and_unknown_endpoints(spark):
    lines = _lines(spark, ["0,1,2", "0,1,5", "1,0,3", "0,9,1"], path="/in/b.txt").unionByName(
        _lines(spark, ["0,1,7", "1,0,0"], path="/in/a.txt")
    )
    nodes = spark.createDataFrame([(1, 0, None), (1, 1, None), (1, 1, None)], "graph_id bigint, node_id bigint, label string")
    result = E.ingest_edge_lines(lines, nodes)
    edges = sorted((r.src, r.dst, r.weight) for r in result.edges.collect())
    assert edges == [(0, 1, 5.0), (1, 0, 3.0)]
    q = [(r.value, r.reason) for r in result.quarantine.collect()]
    assert q == [("0,9,1", "unknown_endpoint")]
    rep = result.report.collect()[0]
    assert (rep.lines, rep.parsed, rep.cells, rep.overwritten, rep.unknown_endpoint) == (6, 5, 2, 3, 1)
    assert rep.lines == rep.comments + rep.blanks + rep.malformed + rep.non_finite + rep.unknown_endpoint + rep.parsed


def test_lines_stay_in_place_when_endpoints_are_checked(spark):
    lines = spark.range(50).selectExpr("1L as graph_id", "'a' as file_path", "id as line_no", "concat(id, ',', id + 1, ',1') as value")
    nodes = spark.range(50).select(F.lit(1).cast("bigint").alias("graph_id"), F.col("id").alias("node_id"))
    found = E.ingest_edge_lines(lines, nodes, ScratchTables(spark, "lines").put)
    assert [(r.line_no, r.reason) for r in found.quarantine.collect()] == [(49, "unknown_endpoint")]
    assert "hashpartitioning" not in found.quarantine._jdf.queryExecution().executedPlan().toString()


def test_ids_and_weights_in_unusual_forms(spark):
    values = ["007,-0,1", "\t5 ,6,7", "5\r,6,7", "5.0,6,7", "1,2,1d", "1,2,1e999", "1,2,+INFINITY", "\x01// 1,2,3", "1,2", "1,2,3,4,5"]
    assert _outcomes(spark, values) == [
        ("parsed", 7, 0, 1.0),
        ("parsed", 5, 6, 7.0),
        *[("malformed", None, None, None)] * 4,
        ("non_finite", None, None, None),
        ("comment", None, None, None),
        ("malformed", None, None, None),
        ("parsed", 1, 2, 3.0),
    ]


def test_a_line_is_split_once(spark):
    plan = E.parse_edges(_lines(spark, ["0,1,2"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
