"""Stages of the corpus pipeline on documents without an id or with a repeated one."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkrank.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, of which ``near`` differs from ``base`` in one word."""
    turn = random.Random(11)
    found = {name: ["".join(turn.choices("abcdefgh", k=5)) for _ in range(100)] for name in ("base", "one", "two", "three", "four")}
    found["near"] = [*found["base"][:-1], "changed"]
    found["near_one"] = [*found["one"][:-1], "changed"]
    return {name: " ".join(words) for name, words in found.items()}


def _docs(spark, texts, named):
    return spark.createDataFrame([(i, texts[name], "xx", "s", len(texts[name])) for i, name in named], SCHEMA).repartition(3)


def _names(texts, kept):
    name = {text: name for name, text in texts.items()}
    return sorted(name[row.text] for row in kept.collect())


def test_near_copies_do_not_take_other_documents_with_them(spark, texts):
    named = [(0, "base"), (None, "near"), (None, "one"), (None, "near_one"), (None, "two"), (None, "two"), (5, "three"), (5, "four"), (5, "near")]
    kept = _names(texts, corpus_pipeline.keep_one_of_each_group(spark, _docs(spark, texts, named), ""))
    assert sum(name in kept for name in ("one", "near_one")) == 1
    assert [name for name in kept if name not in ("one", "near_one")] == ["base", "four", "three", "two"]


def test_leaks_do_not_take_other_documents_with_them(spark, texts, tmp_path):
    spark.createDataFrame([(1, texts["one"])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _docs(spark, texts, [(None, "one"), (None, "two"), (5, "near_one"), (5, "three")])
    assert _names(texts, corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == ["three", "two"]


def test_mix_takes_words_of_each_document_by_itself(spark, texts):
    docs = _docs(spark, texts, [(None, "one"), (None, "two"), (None, "two"), (5, "three"), (5, "four")])
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert [row.taken for row in mixed.collect()] == [100] * 5
    assert mixed.columns == [*docs.columns, "taken"]


def test_other_columns_come_through_all_stages(spark, texts, tmp_path):
    names = ["spans", "kept", "bad", "_doc", "_twin", "_before", "_copy", "row", "item", "A.b"]
    given = _docs(spark, texts, [(1, "one"), (2, "two"), (3, "three"), (3, "three"), (None, "four")])
    for place, name in enumerate(names):
        given = given.withColumn(name, F.concat(F.lit(f"{place} "), F.substring("text", 1, 20)))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = given
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == given.columns + ["taken"] * (name == "mixing")
        assert docs.drop("taken").exceptAll(given).isEmpty() and docs.count() >= 4, name
