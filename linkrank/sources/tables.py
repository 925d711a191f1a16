"""Readers for the service's tables, each with a fixed schema (no inference).

A table folder holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Every reader selects only its declared columns, so scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "graphs": T.StructType(
        [
            T.StructField("graph_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("id_scheme", T.StringType()),
            T.StructField("alpha", T.DoubleType()),
            T.StructField("max_iter", T.IntegerType()),
            T.StructField("tol", T.DoubleType()),
            T.StructField("check_every", T.IntegerType()),
            T.StructField("block_size", T.IntegerType()),
            T.StructField("created_at", T.TimestampNTZType()),
        ]
    ),
    "nodes": T.StructType(
        [
            T.StructField("graph_id", T.LongType()),
            T.StructField("node_id", T.LongType()),
            T.StructField("label", T.StringType()),
            T.StructField("added_at", T.TimestampNTZType()),
        ]
    ),
    "edge_lines": T.StructType(
        [
            T.StructField("graph_id", T.LongType()),
            T.StructField("file_path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "cell_updates": T.StructType(
        [
            T.StructField("update_id", T.LongType()),
            T.StructField("graph_id", T.LongType()),
            T.StructField("src", T.LongType()),
            T.StructField("dst", T.LongType()),
            T.StructField("weight", T.DoubleType()),
            T.StructField("op", T.StringType()),
            T.StructField("event_time", T.TimestampNTZType()),
            T.StructField("ingest_time", T.TimestampNTZType()),
        ]
    ),
    "vectors": T.StructType(
        [
            T.StructField("graph_id", T.LongType()),
            T.StructField("role", T.StringType()),
            T.StructField("id", T.LongType()),
            T.StructField("value", T.DoubleType()),
        ]
    ),
    "vector_blocks": T.StructType(
        [
            T.StructField("graph_id", T.LongType()),
            T.StructField("block_size", T.IntegerType()),
            T.StructField("block", T.LongType()),
            T.StructField("values", T.ArrayType(T.DoubleType())),
        ]
    ),
    "lineitem": T.StructType(
        [
            T.StructField("l_orderkey", T.LongType()),
            T.StructField("l_partkey", T.LongType()),
            T.StructField("l_suppkey", T.LongType()),
            T.StructField("l_linenumber", T.IntegerType()),
            T.StructField("l_quantity", T.DoubleType()),
            T.StructField("l_returnflag", T.StringType()),
        ]
    ),
    "orders": T.StructType(
        [T.StructField("o_orderkey", T.LongType()), T.StructField("o_custkey", T.LongType())]
    ),
    "customer": T.StructType(
        [T.StructField("c_custkey", T.LongType()), T.StructField("c_nationkey", T.IntegerType())]
    ),
    "supplier": T.StructType(
        [T.StructField("s_suppkey", T.LongType()), T.StructField("s_nationkey", T.IntegerType())]
    ),
    "part": T.StructType([T.StructField("p_partkey", T.LongType())]),
    "nation": T.StructType([T.StructField("n_nationkey", T.IntegerType())]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared columns and types.

    Columns are cast to the declared types, so a file written with narrower integer
    types still yields the documented schema.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
