"""The operators applied to whole input tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm import (archive, exact_dedup, katz, language, mixing, neighbours, packing,
                           private_data, repeats, sharding, simhash, whitening)
from ratinglab.llm.tables import read_documents, read_embeddings

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def id_remainder(n: int) -> Column:
    """A fixed fold of each document: crc32 of its id in decimal, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_documents(spark, data_dir), path)


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its class of equal texts."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts, a digest of the plain kinds, and all spans."""
    found = private_data.find_private_data(read_documents(spark, data_dir))
    of = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    base = F.filter("found", lambda s: s["kind"].isin(*private_data.BASE_KINDS))
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in private_data.BASE_KINDS],
        F.sha2(private_data.span_list(base), 256).alias("base_sha256"),
        private_data.span_list(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda s: s["score"])).alias("top_score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, data_dir)
    references = language.reference_texts(docs.where(id_remainder(4) != 2))
    named = docs.select("doc_id", "text")
    return language.identify_languages(named, references).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 64, by its id."""
    return sharding.assign_shards(read_documents(spark, data_dir).select("doc_id"), "doc_id", SHARDS
                                  ).select("doc_id", "slot", "shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes of every document."""
    return mixing.mix_sources(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and its component of near-duplicates."""
    return simhash.near_duplicates(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings, by cosine, of every fiftieth one."""
    vectors = read_embeddings(spark, data_dir).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("id") % 50 == 0))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, and what is left without passages of 50 words seen in earlier documents."""
    return repeats.repeat_report(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a word-pair model of nine tenths of them."""
    held_out = id_remainder(10) == 0
    return katz.score_texts(read_documents(spark, data_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's 16 leading whitened components."""
    vectors = read_embeddings(spark, data_dir).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whitening.whitened_components(vectors).withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, written to an archive, found again by its URL and read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    written = archive.write_archive(pages)
    return written.read(written.find(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
