"""Global ranks computed without moving every row into one task.

A window with an ``orderBy`` but no ``partitionBy`` sorts the whole input in a
single task.  Here rows are first counted per distinct key, so a key that many rows
share is one row.  The distinct keys are range-partitioned and written once with their
partition number; both the row offsets per partition and the ranks within it read what was
written, so they cannot disagree about the boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statledger.session import scratch_path


def with_global_rank(df: DataFrame, rank_col: str, keys: list[str], order: list[Column]) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows that come before a row in ``order``.

    ``order`` sorts by the columns ``keys``; rows with equal keys share a rank, and the next
    ranks are skipped.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "ranked-keys")
    (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).repartitionByRange(*order)
     .withColumn("_range_part", F.spark_partition_id()).write.parquet(path))
    counted = spark.read.parquet(path)
    sizes = counted.groupBy("_range_part").agg(F.sum("_rows").alias("_part_rows"))
    # One row per partition: the number of rows in all earlier partitions.
    offsets = sizes.select(
        "_range_part",
        (F.sum("_part_rows").over(Window.orderBy("_range_part")) - F.col("_part_rows")).alias("_offset"))
    upto = F.sum("_rows").over(Window.partitionBy("_range_part").orderBy(*order))
    ranks = (counted.withColumn("_before", upto - F.col("_rows")).join(F.broadcast(offsets), "_range_part")
             .select(*(F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)),
                     (F.col("_offset") + F.col("_before") + 1).cast("bigint").alias(rank_col)))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & df[k].eqNullSafe(ranks[f"_key_{i}"])
    return df.join(ranks, same).select(*df.columns, rank_col)
