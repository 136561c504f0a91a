import os

import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                         T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                         # names that operators use for themselves must not clash
                         T.StructField("size", T.LongType()), T.StructField("bits", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def build(rows):
        full = [(*r, None, None)[:4] + (1, "x") for r in rows]
        return spark.createDataFrame(full, DOCUMENT).repartition(3)
    return build


@pytest.fixture(scope="session")
def corpus(spark):
    """The smallest sample corpus: its folder and its (doc_id, text) rows."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return folder, [tuple(r) for r in rows]


# Invented for the tests: nulls, blanks only, ties, repeats and a very long text.
ODD_TEXTS = [None, "", " \t\n", "one", "one", " one\n", "One two three", "one two three four five six",
             "one two three four five six", "ONE two three four five six", "über straße 漢字 😀 x", "a" * 100_000,
             "word " * 30_000, " nbsp em\x1cfs", "'s don't I'll 123 !!! <|endoftext|> ok"]


@pytest.fixture(scope="session")
def odd_rows():
    return [(i * 3 % 17, t) for i, t in enumerate(ODD_TEXTS)]
