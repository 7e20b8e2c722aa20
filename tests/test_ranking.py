"""Global ranks against a plain sort, with many ties and NULLs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from statledger.operators.ranking import with_global_rank


@pytest.mark.parametrize("partitions", [8, 32])
def test_ranks_match_a_plain_sort(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(300_000).select("id", F.when(F.col("id") % 97 != 0, F.pmod(F.xxhash64("id"), F.lit(90_000))).alias("total"))
        got = with_global_rank(rows, "place", ["total"], [F.desc_nulls_last("total")]).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == 300_000
    values = np.sort(got["total"].dropna().to_numpy())
    larger = len(values) - np.searchsorted(values, got["total"].fillna(-1).to_numpy(), side="right")
    assert (got["place"].to_numpy() == larger + 1).all()
