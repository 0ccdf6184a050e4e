"""Parquet tables on any Hadoop-compatible file system.

The layers are plain Parquet folders. A table counts as published once its
``_SUCCESS`` marker exists, which the output committer writes after all files
of a job are in place. Changes go to new folders, and readers pick the complete
ones (:mod:`roadlake.plans.snapshots`, :class:`roadlake.plans.ingest.RawLayer`).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.session import checkpoint_root


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_published(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder; empty if it is missing."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` that hold a ``_SUCCESS`` marker."""
    fs, pattern = _fs(spark, path.rstrip("/") + "/*/_SUCCESS")
    return sorted(str(found.getPath().getParent().getName()) for found in fs.globStatus(pattern) or [])


def file_signature(spark: SparkSession, path: str) -> str:
    """Length and modification time of every file below a path, as text.

    Used to tell whether built layers still belong to their inputs.
    """
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return f"{path}:missing"
    parts = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
    return f"{path}|" + ",".join(sorted(parts))


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/roadlake/{purpose}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write a DataFrame as Parquet."""
    writer = df.write.format("parquet").option("compression", "zstd").mode("append" if append else "overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet table with a known schema, in the schema's column order.

    Giving the schema keeps partition columns at their declared type instead
    of a type guessed from folder names.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result below the checkpoint root and read it back."""
    path = new_run_folder(df.sparkSession, purpose)
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)



def fingerprint(columns: Sequence[str]) -> tuple[Column, Column]:
    """Aggregates ``n`` and ``checksum``: row count and an order-independent checksum of the columns."""
    return F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(28,0)")).alias("checksum")
