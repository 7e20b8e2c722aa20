"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from statledger.session import scratch_path

#: Bytes of rows that Spark hands to Python at once; by rows alone, long texts could fill a worker's memory.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started here hand rows to Python in batches of about BATCH_BYTES; afterwards the session is as before."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder once and return the written rows.

    Cuts the lineage with files that every executor can read, so a lost executor
    costs at most the tasks it was running.  Meanwhile rows go to Python in small batches.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, prefixed with underscores until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
