"""The corpus pipeline: from raw documents to packed training sequences.

``run(spark, data_dir)`` applies the stages in turn to ``documents``; each
works on the saved result of the one before.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm import exact_dedup, language, mixing, packing, simhash
from ratinglab.llm.tables import read_documents, saved


def _rows(docs: DataFrame) -> DataFrame:
    """Each document whole, as ``doc``, with ``row``, a key from its place in its file: ids may be null or repeat."""
    return docs.select(F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row"), F.struct("*").alias("doc"))


def _by_row(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def _one_of_each(rows: DataFrame, classes: DataFrame, *first: Column) -> DataFrame:
    """One document of each class: the least by ``first``, then by id, null last."""
    place = F.struct(*first, F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("id"), "row")
    best = rows.select("row", place.alias("place")).join(classes, "row").groupBy("class").agg(F.min("place").alias("place"))
    return rows.join(best.select("place.row"), "row", "left_semi").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str, wanted: list[str] | None = None) -> DataFrame:
    """Names the language of every document without a label, and drops those in no ``wanted`` language.

    Null texts and texts without letters are in no language.  By default every
    other text stays.  If no document is labelled, none can be named: then the
    label stays null, and a list of wanted languages drops them all.
    """
    rows = _rows(docs)
    found = language.identify_languages(_by_row(rows), language.reference_texts(docs)).select(
        F.col("doc_id").alias("row"), F.nullif("lang_pred", F.lit(language.UNKNOWN)).alias("named"))
    label = F.coalesce("doc.lang", "named")
    known = F.col("doc.text").rlike(r"\p{L}") if wanted is None else label.isin(wanted) & F.col("doc.text").rlike(r"\p{L}")
    return rows.join(found, "row").where(known).select(F.col("doc").withField("lang", label).alias("doc")).select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each class of equal texts: the longest original, then the smallest id."""
    rows = _rows(docs)
    found = exact_dedup.exact_duplicates(_by_row(rows))
    return _one_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("text_sha256").alias("class")),
                        (-F.coalesce(F.length("doc.text"), F.lit(0))).alias("shorter"))


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each component of near-duplicates, that with the smallest id."""
    rows = _rows(docs)
    found = simhash.near_duplicates(_by_row(rows), simhash.SHINGLE_WORDS, simhash.MAX_BITS)
    return _one_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("class")))


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents as the mix of sources takes them.

    Each language of a source has a share of its own, so that one language can't
    crowd out the others.  A document comes as many times as the mix takes its
    words, rounded; rows that share an id share their number of times.
    """
    by_language = docs.withColumn("source", F.to_json(F.struct("source", "lang")))
    taken = mixing.mix_sources(by_language).groupBy(F.col("doc_id").alias("id")).agg(
        F.when(F.sum("size") > 0, F.round(F.sum("taken") / F.sum("size"))).otherwise(1).cast("int").alias("times")).where("times > 0")
    return (docs.select(F.struct("*").alias("doc")).join(taken, F.col("doc.doc_id").eqNullSafe(F.col("id")))
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences; returns every piece with its ids and place."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, path, with_ids=True)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_fingerprints),
    ("source mixing", weighted_sources),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
