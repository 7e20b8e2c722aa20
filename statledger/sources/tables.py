"""Read the landing and state tables with their declared schemas, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statledger.model import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table ``<data_dir>/<name>.parquet`` with the library's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty table of the declared schema, the state before the first sync."""
    return spark.createDataFrame([], TABLE_SCHEMAS[name])
