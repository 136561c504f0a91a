"""Stages of the corpus pipeline on tables with repeated rows, null ids and no labels."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def stage(spark, documents, scratch_dir):
    """Applies a stage to a saved table of rows; returns the ids and texts that stay."""
    def run(apply, rows):
        documents(rows).write.parquet(f"{scratch_dir}/documents.parquet")
        docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
        left = apply(spark, docs, scratch_dir)
        assert left.columns == docs.columns
        return sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str)
    return run


LONG = "every morning the old baker opens his shop and sells warm bread to the people of the town"
GERMAN = "jeden Morgen öffnet der alte Bäcker seinen Laden und verkauft den Leuten der kleinen Stadt warmes Brot"
OTHER = "rain fell on the quiet harbour while two ships waited for the tide to carry them out again"


@pytest.mark.parametrize("apply", [corpus_pipeline.distinct_texts, corpus_pipeline.distinct_fingerprints])
def test_one_row_of_each_class_stays(stage, apply):
    rows = [(2, LONG), (1, LONG), (1, LONG), (None, LONG), (None, OTHER), (None, OTHER)]
    assert stage(apply, rows) == [(1, LONG), (None, OTHER)]


def test_languages_are_named_and_chosen(spark, documents, scratch_dir):
    # made up for the test: two languages, some documents without a label
    rows = [(i, f"{LONG} {OTHER} {i}", "en", "web") for i in range(8)] + [(i, f"{GERMAN} {i}", "de", "web") for i in range(8, 16)]
    rows += [(20, LONG, None, "web"), (21, GERMAN, None, "web"), (22, "77", "en", "web"), (23, None, None, "web")]
    documents(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    named = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, docs, scratch_dir).collect()}
    assert named == {**{i: "en" for i in range(8)}, **{i: "de" for i in range(8, 16)}, 20: "en", 21: "de"}
    german = corpus_pipeline.known_language(spark, docs, scratch_dir, ["de"]).collect()
    assert {r["doc_id"] for r in german} == {*range(8, 16), 21}


def test_all_stages(spark, documents, scratch_dir):
    rows = [(i, f"{LONG if i % 2 else OTHER} and then number{i} of the{i} day{i} came{i} along{i}", "en", f"s{i % 2}") for i in range(30)]
    rows += [(50, rows[3][1], "en", "s1"), (51, "12", "en", "s1"), (52, None, None, None)]
    table = documents(rows).withColumn("_row", F.lit(7)).withColumn("_copy", F.lit("c")).withColumn("row", F.lit(1))
    table.withColumn("times", F.lit(9)).write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept and kept <= set(range(30))
    assert all(sum(r["length"] for r in pieces if r["sequence_id"] == s) <= 4096 for s in {r["sequence_id"] for r in pieces})


def test_texts_with_letters_stay_without_labels(stage):
    rows = [(1, LONG), (2, "12 !!"), (3, None), (None, "é"), (None, "34"), (4, "")]
    assert stage(corpus_pipeline.known_language, rows) == [(1, LONG), (None, "é")]


def test_languages_of_a_source_are_mixed_by_weight(spark, documents, scratch_dir):
    # made up for the test: one source, as many words in either language
    rows = [(i, f"{LONG} {i}", "de" if i % 2 else "en", "web") for i in range(200)]
    documents(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    taken = {r["lang"]: r["count"] for r in corpus_pipeline.weighted_sources(spark, docs, scratch_dir).groupBy("lang").count().collect()}
    assert taken["de"] > 1.5 * taken["en"] > 0
