"""What each landing came to, stored per landing and replaced only where new copies arrived.

A refresh compares how many rows of each landing have arrived, which the files' footers tell,
with how many its stored result was made from.  Only the landings that grew are read and
worked out again::

    <root>/landing_results/verdicts/refresh=<id>/    (the counting copies of those landings, without their texts)
    <root>/landing_results/landings/refresh=<id>/    (one row per landing, written last)

A landing's newest row names the refresh whose verdicts hold for it, so a refresh that fails
half-way changes no report, and the next one does its work again.  Nothing is overwritten.
"""

from __future__ import annotations

import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from statledger.operators import landing
from statledger.streaming.landings import LandingStreams, arrived_caches, judged_rows

SUMMARY = ("snapshot_ts timestamp_ntz, copies long, ignored long, superseded long, accepted long, rejected long, "
           "players_named long, late long, last_landed_at timestamp_ntz")
LANDINGS = f"{SUMMARY}, arrived long, refresh string"
VERDICTS = "snapshot_ts timestamp_ntz, file_id long, uuid string, reason string, refresh string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # before the first refresh
        return spark.createDataFrame([], schema)


def landing_results(spark: SparkSession, streams: LandingStreams) -> DataFrame:
    """The newest row of every landing: its delivery report, the rows it was made from and its refresh."""
    rows = _stored(spark, f"{streams.results}/landings", LANDINGS)
    newest = F.max_by(F.struct(*rows.columns), "arrived").alias("newest")
    return rows.groupBy("snapshot_ts").agg(newest).select("newest.*")


def landing_verdicts(spark: SparkSession, streams: LandingStreams) -> DataFrame:
    """The counting copy of every stat file per landing: snapshot_ts, file_id, uuid and reason."""
    current = landing_results(spark, streams).select("snapshot_ts", "refresh")
    return _stored(spark, f"{streams.results}/verdicts", VERDICTS).join(current, ["snapshot_ts", "refresh"]).drop("refresh")


def grown_landings(spark: SparkSession, streams: LandingStreams) -> DataFrame:
    """The landings with rows that their stored result does not know: snapshot_ts and the rows ``arrived``."""
    copies = judged_rows(spark, streams).groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("copies"))
    caches = arrived_caches(spark, streams).groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("caches"))
    arrived = copies.join(caches, "snapshot_ts", "left").select(
        "snapshot_ts", (F.col("copies") + F.coalesce("caches", F.lit(0))).alias("arrived"))
    return arrived.join(landing_results(spark, streams).select("snapshot_ts", "arrived"), ["snapshot_ts", "arrived"], "left_anti")


def refresh(spark: SparkSession, streams: LandingStreams) -> list:
    """Work out the landings that grew since the last refresh; their run times.

    One writer at a time, as for the streams themselves.
    """
    grown = grown_landings(spark, streams).collect()  # one row per landing, a few a day
    if not grown:
        return []
    times = [r.snapshot_ts for r in grown]
    run = _uuid.uuid4().hex
    rows, caches = (df.where(F.col("snapshot_ts").isin(times)) for df in (judged_rows(spark, streams), arrived_caches(spark, streams)))
    path = f"{streams.results}/verdicts/refresh={run}"
    landing.counting_judged(rows.select("snapshot_ts", "path", "is_stat_file", "landed_at", "file_id", "uuid", "reason")).select(
        "snapshot_ts", "file_id", "uuid", "reason").write.parquet(path)
    verdicts = spark.read.schema(VERDICTS).parquet(path)
    arrived = spark.createDataFrame(grown, "snapshot_ts timestamp_ntz, arrived long")
    (landing.landing_summary(rows, caches, classified=verdicts).join(arrived, "snapshot_ts")
     .coalesce(1).write.parquet(f"{streams.results}/landings/refresh={run}"))
    return times
