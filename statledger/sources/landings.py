"""Landed copies of stat files and name caches, as the sync job receives them.

A landing is every copied file that shares one run time (``snapshot_ts``).  A
copy may be delivered more than once; the copy that counts is the one that
landed last (then the highest id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statledger.functions.documents import is_null_json, is_string, parse_strict
from statledger.session import prepare

# A stat file lies directly under stats/ and ends in lower-case ".json"; the file
# stem is the player id, kept as written.
STAT_FILE_PATH = r"^stats/([^/]+)\.json\z"


def is_stat_file(path: F.Column) -> F.Column:
    """True when a landed path is a stat file (NULL paths are not)."""
    return F.coalesce(path.rlike(STAT_FILE_PATH), F.lit(False))


def stat_file_copies(stat_files: DataFrame) -> DataFrame:
    """Every copy whose path is a stat file, with its player id."""
    return (stat_files
            .where(F.col("path").rlike(STAT_FILE_PATH))
            .withColumn("uuid", F.regexp_extract("path", STAT_FILE_PATH, 1)))


def counting_copies(stat_files: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per landing and stat-file path: the copy that counts.

    Columns: snapshot_ts, uuid, path, file_id, landed_at, text.  The shuffle is on
    the player id, so a large landing spreads over all tasks and jobs that follow a
    player through the landings need no second one.  The partition count is fixed (default
    ``spark.sql.shuffle.partitions``) rather than left to adaptive coalescing:
    the documents are parsed right after this shuffle, and that work scales with
    CPU, not with the bytes the coalescing rule measures.
    """
    n = partitions or int(stat_files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    latest = Window.partitionBy("uuid", "snapshot_ts").orderBy(F.desc("landed_at"), F.desc("file_id"))
    return (stat_file_copies(stat_files)
            .repartition(n, "uuid")
            .withColumn("_copy_rank", F.row_number().over(latest))
            .where(F.col("_copy_rank") == 1)
            .select("snapshot_ts", "uuid", "path", "file_id", "landed_at", "text"))


def scan_stat_files(stat_files: DataFrame) -> DataFrame:
    """The stat files of every landing, one counting copy per landing and id, text unchanged."""
    return counting_copies(stat_files).select("snapshot_ts", "uuid", "file_id", "text")


def name_cache_entries(name_caches: DataFrame) -> DataFrame:
    """Usable entries of every name-cache copy, with the copy's landing time.

    A copy contributes only when its text is exactly one JSON array.  An entry is
    usable when it is an object whose ``uuid`` is a string and whose ``name`` is a
    string or null; ``pos`` counts every array element, usable or not.
    Columns: cache_id, snapshot_ts, landed_at, pos, uuid, name.
    """
    prepare(name_caches.sparkSession)
    arrays = name_caches.select(
        "cache_id", "snapshot_ts", "landed_at",
        F.try_variant_get(parse_strict(F.col("text")), "$", "array<variant>").alias("entries"))
    entries = arrays.select("cache_id", "snapshot_ts", "landed_at", F.posexplode("entries").alias("pos", "entry"))
    uuid_v = F.variant_get("entry", "$.uuid", "variant")
    name_v = F.variant_get("entry", "$.name", "variant")
    usable = is_string(uuid_v) & (is_string(name_v) | is_null_json(name_v))
    return (entries
            .where(F.coalesce(usable, F.lit(False)))
            .select("cache_id", "snapshot_ts", "landed_at",
                    F.col("pos").cast("int").alias("pos"),
                    F.try_variant_get(uuid_v, "$", "string").alias("uuid"),
                    F.try_variant_get(name_v, "$", "string").alias("name")))


def scan_name_cache(name_caches: DataFrame) -> DataFrame:
    """Usable name-cache entries with their 0-based position: cache_id, snapshot_ts, pos, uuid, name."""
    return name_cache_entries(name_caches).select("cache_id", "snapshot_ts", "pos", "uuid", "name")
