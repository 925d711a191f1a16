"""Each operator over its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.decontamination import find_benchmark_passages
from linkrank.llm.embedding_duplicates import link_embeddings
from linkrank.llm.exact_copies import group_copies
from linkrank.llm.language import identify_languages, learn_languages
from linkrank.llm.mixing import mix_sources
from linkrank.llm.near_duplicates import link_documents
from linkrank.llm.quality import judge_documents, train_quality_model
from linkrank.llm.repeated_passages import remove_repeated_passages
from linkrank.llm.repeated_strings import remove_repeated_strings
from linkrank.llm.secrets import described, find_secrets
from linkrank.llm.tables import read_table
from linkrank.llm.token_counts import count_tokens


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighed 1, 2, 3 in turn, takes from each document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and where it stands."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("twin")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts of three common kinds, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    common = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
        F.sha2(described(common), 256).alias("base_sha256"), described(F.col("spans")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))


def token_counts(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Words and word pieces per document, by default of a vocabulary in ``TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, tables_dir, "documents"), path)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without runs of 20 words that came before."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that came before."""
    kept = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_judgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is rude or junk, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_documents(docs, train_quality_model(docs, read_table(spark, tables_dir, "labels"))).select("doc_id", "bad", "kept")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a quarter of them, by a checksum of the id, is held out from
    learning.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    judged = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all documents."""
    return link_documents(read_table(spark, tables_dir, "documents")).drop("twin")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z, and which row of each stays."""
    return group_copies(read_table(spark, tables_dir, "documents"))
