"""Sparse products, dense cores and triangles against plain Python, and laws of numbering and history."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from linkrank.plans import jobs

EDGE = "graph_id bigint, src bigint, dst bigint, weight double"


@pytest.fixture(scope="module")
def cells():
    """Two random graphs, one with a hub, and a third without any cell."""
    turn = random.Random(21)
    found = {(1, turn.randrange(30), turn.randrange(30)) for _ in range(140)} | {(2, turn.randrange(12), turn.randrange(12)) for _ in range(70)}
    return sorted(found | {(1, 0, i) for i in range(30)} | {(1, i, 0) for i in range(30)})


@pytest.fixture(scope="module")
def nodes(spark):
    return spark.createDataFrame([(g, i) for g, n in ((1, 33), (2, 12), (3, 2)) for i in range(n)], "graph_id bigint, id bigint")


@pytest.fixture(scope="module")
def neighbours(cells):
    found = defaultdict(set)
    for g, a, b in cells:
        if a != b:
            found[g, a].add(b)
            found[g, b].add(a)
    return found


def test_history_holds_the_present_and_past_edges(spark, tables_dir):
    history = jobs.edge_history(spark, tables_dir).cache()
    present = history.where("valid_to is null").select("graph_id", "src", "dst", "weight")
    merged = jobs.merge_cell_updates(spark, tables_dir)
    assert present.exceptAll(merged).isEmpty() and merged.exceptAll(present).isEmpty()
    moment = F.lit(jobs.AS_OF).cast("timestamp_ntz")
    held = history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    then, held = jobs.edges_as_of(spark, tables_dir), held.select("graph_id", "src", "dst", "weight")
    assert then.exceptAll(held).isEmpty() and held.exceptAll(then).isEmpty()
