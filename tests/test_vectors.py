"""Sparse vector operators on a small example, including blocked round trips."""

import pytest

from linkrank.operators import vector as V

X = {0: 1.0, 1: -2.0, 3: 0.0}
Y = {1: 4.0, 2: 5.0}


def _vec(spark, d, gid=1):
    return spark.createDataFrame([(gid, k, v) for k, v in d.items()], "graph_id bigint, id bigint, value double")


def _dict(df):
    return {r.id: r.value for r in df.collect()}


@pytest.fixture
def xy(spark):
    return _vec(spark, X), _vec(spark, Y)


def test_elementwise(spark, xy):
    x, y = xy
    assert _dict(V.vector_add(x, y)) == {0: 1, 1: 2, 2: 5, 3: 0}
    assert _dict(V.vector_subtract(x, y)) == {0: 1, 1: -6, 2: -5, 3: 0}
    assert _dict(V.vector_set(x, y)) == {0: 1, 1: 4, 2: 5, 3: 0}
    assert _dict(V.vector_abs(x)) == {0: 1, 1: 2, 3: 0}
    assert _dict(V.vector_scale(y, 0.5)) == {1: 2, 2: 2.5}
    assert _dict(V.vector_compact(x)) == {0: 1, 1: -2}


def test_reductions(spark, xy):
    x, y = xy
    g = spark.createDataFrame([(1,)], "graph_id bigint")
    assert V.vector_norm1(x, g).collect()[0].norm1 == 3
    assert V.vector_dot(x, y, g).collect()[0].dot == -8


def test_zero_indicator(spark, xy):
    x, _ = xy
    nodes = spark.createDataFrame([(1, i) for i in range(5)], "graph_id bigint, id bigint")
    g = spark.createDataFrame([(1,)], "graph_id bigint")
    assert _dict(V.zero_indicator(x, nodes, g)) == {2: 1, 3: 1, 4: 1}


def test_block_vector_and_round_trip(spark, xy):
    _, y = xy
    blocks = {r.block: list(r["values"]) for r in V.block_vector(y, 2).collect()}
    assert blocks == {0: [0.0, 4.0], 1: [5.0, 0.0]}
    nodes = spark.createDataFrame([(1, i) for i in range(5)], "graph_id bigint, id bigint")
    back = _dict(V.unfold_vector(V.block_vector(y, 2), nodes))
    assert back == {0: 0.0, 1: 4.0, 2: 5.0, 3: 0.0}


def test_negative_and_large_ids_block_exactly(spark):
    big = 2**60 + 3
    v = _vec(spark, {-3: 1.0, big: 2.0})
    got = {r.block: list(r["values"]) for r in V.block_vector(v, 4).collect()}
    assert got == {-1: [0.0, 1.0, 0.0, 0.0], big // 4: [0.0, 0.0, 0.0, 2.0]}
