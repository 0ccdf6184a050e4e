"""Readers of the three input tables: load ledger, raw rows and delivered files.

Each table is a Parquet folder or file named after the table below a data
folder given by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.contract import DELIVERY_SCHEMA, LEDGER_SCHEMA, RAW_SCHEMA

LEDGER_TABLE = "ingest_batches"
RAW_TABLE = "raw_records"
DELIVERY_TABLE = "delivery_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    # Cast to the contract's types so every later step sees fixed types,
    # whatever the writer of the input chose.
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, LEDGER_TABLE), LEDGER_SCHEMA)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, RAW_TABLE), RAW_SCHEMA)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, DELIVERY_TABLE), DELIVERY_SCHEMA)


@dataclass(frozen=True)
class Inputs:
    """The raw layer: ledger and raw rows."""

    ledger: DataFrame
    raw: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(read_ledger(spark, data_dir), read_raw(spark, data_dir))
