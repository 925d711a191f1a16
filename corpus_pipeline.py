"""Preparing the ``documents`` table for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the
columns of ``docs``; the last adds how many words of each document the final mix takes.

Columns other than ``doc_id, text, source`` and ``n_chars`` come through unchanged, whatever their
names.  Documents without an id, or with one that others have too, are told apart by their text.
An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.decontamination import find_benchmark_passages
from linkrank.llm.mixing import mix_sources
from linkrank.llm.near_duplicates import link_documents
from linkrank.llm.quality import judge_documents, train_quality_model
from linkrank.llm.secrets import find_secrets, redacted
from linkrank.llm.tables import read_table, stored, text_hash

NO_ID = 2**63 - 1

KEY = ["_doc", "_twin"]

# Columns that the stages read or change.
USED = ("doc_id", "text", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _keeps_columns(stage: Stage) -> Stage:
    """Give the stage neutral names for columns it does not use, and the columns their names back.

    Columns that the stage adds come last and replace those of the same name.
    """

    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = {name: name if name in USED else f"column_{place}" for place, name in enumerate(docs.columns)}
        result = stage(spark, docs.toDF(*names.values()), tables_dir)
        added = [name for name in result.columns if name not in names.values()]
        return result.select(*[F.col(own).alias(name) for name, own in names.items() if name not in added], *added)

    return renamed


def _keyed(rows: DataFrame, twin: Column) -> DataFrame:
    """Add the ``KEY`` by which documents are joined: the id with a stand-in for null, and the
    text's hash, which tells documents without an id or with a repeated one apart.
    """
    return rows.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))).withColumn("_twin", twin)


@_keeps_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rude and junk documents.  Null and empty texts stay, and repeated rows are judged alike."""
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return judge_documents(docs, model).filter("kept").select(docs.columns)


@_keeps_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates, and one row of it.

    Null and empty texts are near duplicates of nothing; a null id counts as the largest.
    """
    kept = _keyed(link_documents(docs).filter("kept"), F.col("twin")).select(KEY).distinct()
    repeats = Window.partitionBy(KEY).orderBy("_twin")
    return (
        _keyed(docs, text_hash(F.col("text")))
        .join(kept, KEY, "left_semi")
        .withColumn("_before", F.lag("_twin").over(repeats))
        .filter("_before is null")
        .select(docs.columns)
    )


@_keeps_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.  Null and empty texts hold none."""
    leaks = _keyed(stored(find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark")), "leaks"), F.col("twin"))
    return _keyed(docs, text_hash(F.col("text"))).join(leaks.select(KEY), KEY, "left_anti").select(docs.columns)


@_keeps_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count ``n_chars`` anew.  A null text stays null."""
    clean = find_secrets(docs).withColumn("text", redacted(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@_keeps_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents of which the mix takes words, and add their number as ``taken``.

    Nothing is taken of null and empty texts; repeated rows count one by one.
    """
    # Rows that repeat a document are matched one to one, in the order of their sources.
    copy = F.row_number().over(Window.partitionBy(KEY).orderBy("source"))
    taken = _keyed(mix_sources(docs), F.col("twin")).withColumn("_copy", copy).filter("taken > 0").select(*KEY, "_copy", "taken")
    return _keyed(docs, text_hash(F.col("text"))).withColumn("_copy", copy).join(taken, [*KEY, "_copy"]).drop(*KEY, "_copy")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to the written result of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
