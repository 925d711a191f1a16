"""Rank reports against brute-force versions computed in pandas."""

import pandas as pd
import pytest

from linkrank.operators import reports as RP
from linkrank.operators.edges import node_set
from linkrank.plans import jobs


@pytest.fixture(scope="module")
def converged(spark, tables_dir):
    return jobs.pagerank_converged(spark, tables_dir).toPandas()


def test_top_ranked_matches_a_full_sort(spark, tables_dir, converged):
    got = jobs.top_ranked_nodes(spark, tables_dir).toPandas()
    srt = converged.sort_values(["graph_id", "rank", "id"], ascending=[True, False, True])
    want = srt.groupby("graph_id").head(10).copy()
    want["position"] = want.groupby("graph_id").cumcount() + 1
    a = got.sort_values(["graph_id", "position"])[["graph_id", "position", "id"]].values.tolist()
    b = want.sort_values(["graph_id", "position"])[["graph_id", "position", "id"]].values.tolist()
    assert a == b


def test_top_ranked_with_a_hot_graph_and_ties(spark):
    rows = [(1, i, float(i % 50)) for i in range(5000)] + [(2, i, 1.0) for i in range(3)]
    ranks = spark.createDataFrame(rows, "graph_id bigint, id bigint, rank double")
    got = RP.top_ranked(ranks, 10).toPandas().sort_values(["graph_id", "position"])
    pdf = pd.DataFrame(rows, columns=["graph_id", "id", "rank"]).sort_values(["graph_id", "rank", "id"], ascending=[True, False, True])
    want = pdf.groupby("graph_id").head(10)
    assert got["id"].tolist() == want["id"].tolist()
    assert got.groupby("graph_id")["position"].max().to_dict() == {1: 10, 2: 3}


def test_rank_summary_and_laws(spark, tables_dir, converged):
    got = jobs.rank_summary(spark, tables_dir).toPandas().set_index("graph_id").sort_index()
    g = converged.groupby("graph_id")
    assert got["nodes"].tolist() == g.size().sort_index().tolist()
    assert (got["rank_sum"] - g["rank"].sum().sort_index()).abs().max() < 1e-12
    assert got["iterations"].tolist() == g["iterations"].max().sort_index().tolist()
    edges = jobs.load_edge_table(spark, tables_dir).toPandas()
    negative = set(edges.loc[edges.weight < 0, "graph_id"])
    for gid, row in got.iterrows():
        if gid not in negative:
            assert abs(row.rank_sum - 1) < 1e-9
            assert row.min_rank >= 0.15 / row.nodes - 1e-15


def test_quantiles_are_within_one_percent_of_position(spark, tables_dir, converged):
    got = jobs.approx_rank_quantiles(spark, tables_dir).toPandas()
    for (gid, q), row in got.set_index(["graph_id", "quantile"]).iterrows():
        vals = sorted(converged.loc[converged.graph_id == gid, "rank"])
        n = len(vals)
        lo = sum(v < row.rank_at for v in vals)
        hi = sum(v <= row.rank_at for v in vals)
        target = q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_endpoints_within_two_percent(spark, tables_dir):
    got = jobs.approx_distinct_endpoints(spark, tables_dir).toPandas().set_index("graph_id")
    edges = jobs.load_edge_table(spark, tables_dir).toPandas()
    exact = pd.concat([edges[["graph_id", "src"]].rename(columns={"src": "id"}), edges[["graph_id", "dst"]].rename(columns={"dst": "id"})]).drop_duplicates().groupby("graph_id").size()
    assert set(got.index) == set(exact.index)
    for gid, n in exact.items():
        assert abs(got.loc[gid, "endpoints"] - n) <= 0.02 * n


def test_labels_are_trimmed_and_deduplicated(spark):
    # Made-up labels for the test, including padding and non-ASCII text.
    nodes = spark.createDataFrame(
        [(1, 0, "  Åsa  Node "), (1, 0, "  Åsa  Node "), (1, 1, "   "), (1, 2, None), (1, 3, "\tx\n")],
        "graph_id bigint, node_id bigint, label string",
    )
    ranks = spark.createDataFrame([(1, i, 0.25) for i in range(4)], "graph_id bigint, id bigint, rank double")
    got = {r.id: r.label for r in RP.ranked_node_labels(ranks, nodes).collect()}
    assert got == {0: "Åsa  Node", 1: None, 2: None, 3: "x"}
    assert node_set(nodes).count() == 4


def test_consensus_is_a_normalised_mean(spark, tables_dir):
    got = jobs.rank_aggregation(spark, tables_dir).toPandas()
    for gid, part in got.groupby("graph_id"):
        for col in ("pagerank", "prior", "in_weight"):
            s = part[col].sum()
            assert s == pytest.approx(1.0, abs=1e-9) or s == 0
    assert (got["score"] - (got.pagerank + got.prior + got.in_weight) / 3).abs().max() < 1e-15
