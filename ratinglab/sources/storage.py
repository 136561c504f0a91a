"""Saving tables to a shared folder and reading them back.

Writing a table and reading it again is how the jobs cut lineage: later
stages plan against the saved files instead of re-running every earlier
stage, and a lost executor only costs the stage it was running.  The folder
comes from the session's ``spark.checkpoint.dir`` (a shared file system on a
cluster), never from a machine-local temporary directory.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``<spark.checkpoint.dir>/ratinglab``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return root.rstrip("/") + "/ratinglab"


# Version of the on-disk layout of saved job output.  It is part of every
# folder name, so output written by an older layout is never picked up again.
STORAGE_LAYOUT = "v8"


def input_key(*parts: object) -> str:
    """A short stable name for a job's inputs and parameters."""
    text = "|".join(str(p) for p in (STORAGE_LAYOUT,) + parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, *key_parts: object, fresh: bool = False) -> str:
    """Folder for one job's tables.

    The folder is stable for the same inputs, so a rerun finds what an earlier
    run saved; ``fresh=True`` adds a unique suffix for output that must not be
    shared between runs.
    """
    path = f"{work_root(spark)}/{job}/{input_key(*key_parts)}"
    if fresh:
        path += f"/run-{uuid.uuid4().hex[:12]}"
    return path


def save_table(df: DataFrame, path: str, mode: str = "overwrite",
               partition_by: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the saved copy.

    With ``buckets``, rows are dealt to that many buckets by user_id: tables with
    as many buckets are joined and grouped by user without a shuffle.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if buckets:  # only a table in the session's catalogue knows its buckets
        name = f"ratinglab_{uuid.uuid4().hex}"
        writer = writer.format("parquet").options(path=path, compression="zstd")
        writer.bucketBy(buckets, "user_id").sortBy("user_id").saveAsTable(name)
        return df.sparkSession.table(name)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def user_buckets(rows: int) -> int:
    """Buckets for a table of ``rows`` ratings: up to 200 of 100,000 rows, beyond that of a million at most."""
    return max(min(rows // 100_000, 200), rows // 1_000_000) + 1


def load_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Parquet write (its _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of the data files at ``path``, a file or a folder.

    Asks the file system that the path belongs to, so it works for any URI
    Spark can read.  Raises FileNotFoundError if there is nothing.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(path)
    found, files = fs.listFiles(hpath, True), []
    while found.hasNext():
        status = found.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            files.append((name, int(status.getLen()), int(status.getModificationTime())))
    return sorted(files)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its own file system; raises FileNotFoundError if missing."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def resumable_dir(spark: SparkSession, job: str, fixed: list[str], growing: str) -> str:
    """Folder for a job that resumes where it stopped.

    It stays the same while the ``fixed`` inputs are unchanged and ``growing``
    only gains files.  If a file that an earlier run may have read is changed
    or gone, the job starts over in a new folder.
    """
    base = job_dir(spark, job, growing, *[list_files(spark, p) for p in fixed])
    now = list_files(spark, growing)
    seen = load_table(spark, f"{base}/inputs").collect() if table_exists(spark, f"{base}/inputs") else []
    if seen and {tuple(r)[:3] for r in seen} <= set(now):
        run = seen[0]["run"]
    else:
        run = uuid.uuid4().hex[:12]
    if not seen or {tuple(r) for r in seen} != {(*f, run) for f in now}:
        rows = spark.createDataFrame([(*f, run) for f in now], "name string, size long, modified long, run string")
        save_table(rows.coalesce(1), f"{base}/inputs")
    return f"{base}/run-{run}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def saved_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders at ``path`` that each hold a completed table."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(n for n in names if table_exists(spark, f"{path}/{n}"))
