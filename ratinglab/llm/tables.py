"""Reading the corpus tables and saving intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratinglab.sources.storage import job_dir, save_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared store and read it back."""
    return save_table(df, job_dir(df.sparkSession, f"llm/{name}", fresh=True))


def saved_compactly(df: DataFrame, name: str) -> DataFrame:
    """As ``saved``, for large tables of sorted numbers: they are stored as differences and packed harder."""
    path = job_dir(df.sparkSession, f"llm/{name}", fresh=True)
    df.write.options(**{"compression": "zstd", "parquet.writer.version": "v2"}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, group: str, order: str, tie: list[str], value: str,
                  bits: int = 10) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's earlier rows.

    ``order`` is a uniformly hashed long and ``group`` is never null.  A group
    may hold most of the table, so no window spans it: rows are summed within
    2**bits hash ranges, and the ranges' totals are summed in a small table.
    """
    cut = df.withColumn("_range", F.shiftright(order, 64 - bits))
    totals = cut.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, "_range",
                           F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy(group, "_range").orderBy(order, *tie).rowsBetween(
        Window.unboundedPreceding, -1)
    return (cut.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(totals, [group, "_range"])
            .withColumn("before", F.col("_earlier") + F.col("_within"))
            .drop("_range", "_within", "_earlier"))
