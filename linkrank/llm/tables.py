"""Reading the corpus tables and keeping intermediate results of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import ScratchTables

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    The copy cuts the lineage, survives lost executors and is computed only once.
    """
    return ScratchTables(df.sparkSession, label).put(df)


def text_hash(text: F.Column) -> F.Column:
    """Number that tells texts of documents with one ``doc_id`` apart; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keyed_documents(docs: DataFrame) -> DataFrame:
    """``doc``, ``twin`` and ``text`` of each document, without nulls.

    ``doc`` orders documents by ``doc_id`` with a missing id last.  Rows that share a
    ``doc_id`` are told apart by ``twin``, a hash of the text, so a repeated row gets the
    result of the row it repeats and different texts under one id stay different documents.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        text_hash(text).alias("twin"),
        text.alias("text"),
    )


def original_id(doc: F.Column) -> F.Column:
    """Turn the ``doc`` of :func:`keyed_documents` back into the nullable ``doc_id``."""
    return F.when(doc != 2**63 - 1, doc)
