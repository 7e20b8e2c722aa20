"""Read a world's statistics folder and name cache straight from files.

A game server keeps ``<world>/stats/<uuid>.json`` (one document per player) and
``usercache.json`` next to the world.  These readers turn one copy of that
folder into rows shaped like the landed tables (``stat_files`` and
``name_caches``) for a given run time, so every landing job also runs on a
folder snapshot.  Each file is read whole by the executors; listing is not
recursive, and only ``*.json`` files directly in ``stats/`` are read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from statledger.functions.arith import ts_literal
from statledger.model import NAME_CACHES_SCHEMA, STAT_FILES_SCHEMA


def _file_id(path: F.Column, run_ts: datetime) -> F.Column:
    return F.xxhash64(path, ts_literal(run_ts))


def read_stat_folder(spark: SparkSession, world_dir: str, run_ts: datetime) -> DataFrame:
    """Rows of ``stat_files`` for every ``stats/*.json`` of a world folder.

    ``path`` is ``stats/<file name>`` (the file name is URL-decoded from the file
    metadata), ``landed_at`` the file's modification time and ``file_id`` a hash
    of the full path and the run time.  A missing stats folder is an error; an empty one gives no rows.
    """
    files = (spark.read.option("pathGlobFilter", "*.json")
             .text(f"{world_dir.rstrip('/')}/stats", wholetext=True)
             .select("value", "_metadata.file_name", "_metadata.file_path", "_metadata.file_modification_time"))
    name = F.url_decode(F.regexp_replace("file_name", r"\+", "%2B"))
    return files.select(
        _file_id(F.col("file_path"), run_ts).alias("file_id"),
        ts_literal(run_ts).alias("snapshot_ts"),
        F.col("file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.concat(F.lit("stats/"), name).alias("path"),
        F.col("value").alias("text"),
    ).select(*STAT_FILES_SCHEMA.names)


def read_name_cache_file(spark: SparkSession, cache_path: str, run_ts: datetime) -> DataFrame:
    """The name cache as one ``name_caches`` row; no rows when the file is missing."""
    try:
        raw = (spark.read.text(cache_path, wholetext=True)
               .select("value", "_metadata.file_path", "_metadata.file_modification_time"))
    except AnalysisException:
        return spark.createDataFrame([], NAME_CACHES_SCHEMA)
    return raw.select(
        _file_id(F.col("file_path"), run_ts).alias("cache_id"),
        ts_literal(run_ts).alias("snapshot_ts"),
        F.col("file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.lit("usercache.json").alias("path"),
        F.col("value").alias("text"),
    ).select(*NAME_CACHES_SCHEMA.names)
