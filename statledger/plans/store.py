"""A versioned folder layout that publishes the state tables together.

Plain Parquet has no multi-table transaction, so each sync writes what it changed
into its own folder and only then writes a small commit record, which lists the
folders that make up the new version.  Readers take the newest committed version,
so a run that fails half-way leaves the previous state readable and untouched, and
nothing is ever overwritten or deleted::

    <root>/versions/<n>-<run id>/player_registry/bucket=<b>/
    <root>/versions/<n>-<run id>/stored_documents/bucket=<b>/
    <root>/versions/<n>-<run id>/stored_counters/bucket=<b>/
    <root>/versions/<n>-<run id>/<other tables of the run>/
    <root>/commits/<n>-<run id>/        (one JSON row: version, folder, run_ts, ...)

Players are dealt to buckets by a hash of their id, the same in all three tables.  A
run rewrites the buckets of the players it touched; the new version takes all
others over from the one before.  Within a bucket counters lie in the order of their
sections, so a filter on the section skips the rest.

It assumes a single writer per store, as a scheduled sync is.
"""

from __future__ import annotations

import uuid as _uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from statledger.model import COUNTERS_SCHEMA, DOCUMENTS_SCHEMA, PLAYERS_SCHEMA, SECTIONS

STATE_TABLES = {
    "player_registry": PLAYERS_SCHEMA,
    "stored_documents": DOCUMENTS_SCHEMA,
    "stored_counters": COUNTERS_SCHEMA,
}

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("parts", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])


@dataclass
class State:
    """The three state tables of one version (``version`` 0 is the empty state)."""

    players: DataFrame
    documents: DataFrame
    counters: DataFrame
    version: int = 0
    folder: str | None = None

    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.players, self.documents, self.counters


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def latest_commit(spark: SparkSession, root: str, folder: str | None = None):
    """The newest commit record of a store (or that of a version's ``folder``), or None before the first commit."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/commits/*")
    except AnalysisException:
        return None
    if folder is not None:
        commits = commits.where(F.col("folder") == folder)
    return commits.orderBy(F.desc("version"), F.desc("committed_at")).first()


def bucket_of(uuid: F.Column, buckets: int) -> F.Column:
    """The bucket that a player's rows lie in."""
    return F.pmod(F.xxhash64(uuid), F.lit(buckets)).cast("int")


def _read_parts(spark: SparkSession, parts: dict[str, list[str]], version: int, folder: str) -> State:
    tables = [spark.read.schema(schema).parquet(*parts[name]).select(*schema.names) if parts.get(name) else _empty(spark, schema)
              for name, schema in STATE_TABLES.items()]
    return State(*tables, version=version, folder=folder)


def read_state(spark: SparkSession, root: str, folder: str | None = None, only: set[int] | None = None) -> State:
    """The newest committed state of a store, or the one that ``folder`` was written for; empty tables on the first run.

    ``only`` reads nothing but the buckets with these numbers.
    """
    commit = latest_commit(spark, root, folder)
    if commit is None:
        return State(*(_empty(spark, s) for s in STATE_TABLES.values()))
    parts = {name: [p for p in paths if only is None or int(p.rpartition("=")[2]) in only] for name, paths in commit.parts.items()}
    return _read_parts(spark, parts, commit.version, commit.folder)


def read_version_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame | None:
    """Another table written with the newest committed version, or None."""
    commit = latest_commit(spark, root)
    if commit is None or name not in (commit.tables or []):
        return None
    return spark.read.schema(schema).parquet(f"{commit.folder}/{name}")


@dataclass
class PendingVersion:
    """A fully written version folder that readers cannot see until it is committed."""

    root: str
    version: int
    folder: str
    tables: list[str]
    run_ts: datetime
    buckets: int
    written: dict[str, list[str]]
    taken_over: dict[str, list[str]]

    def state(self, spark: SparkSession) -> State:
        """What was written for this version; buckets taken over are not part of it."""
        return _read_parts(spark, self.written, self.version, self.folder)


def _write_buckets(spark: SparkSession, table: DataFrame, path: str, buckets: int) -> list[str]:
    """Write a table bucket by bucket; the folders of those that have rows."""
    order = ["bucket", *(c for c in ("section", "uuid") if c in table.columns)]
    (table.withColumn("bucket", bucket_of(F.col("uuid"), buckets)).repartition(buckets, "bucket").sortWithinPartitions(*order)
     .write.partitionBy("bucket").parquet(path))
    found = spark.read.schema("bucket int").parquet(path).distinct().collect()  # read off the folders' names
    return [f"{path}/bucket={r.bucket}" for r in found]


def write_version(spark: SparkSession, root: str, state: State, run_ts: datetime,
                  extra: dict[str, DataFrame] | None = None, replacing: set[int] | None = None) -> PendingVersion:
    """Write a new version of the state (plus ``extra`` tables) without committing it.

    ``replacing`` names the buckets that ``state`` holds; the others stay as they are.  By default it
    holds all, and the store gets as many buckets as a shuffle has partitions, so that each is a task's work.
    """
    previous = latest_commit(spark, root)
    version = (previous.version if previous is not None else 0) + 1
    folder = f"{root}/versions/{version:08d}-{_uuid.uuid4().hex}"
    buckets = previous.buckets if replacing is not None else int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = {} if replacing is None else {name: [p for p in paths if int(p.rpartition("=")[2]) not in replacing]
                                         for name, paths in previous.parts.items()}
    written = {}
    for (name, schema), table in zip(STATE_TABLES.items(), state.tables()):
        written[name] = _write_buckets(spark, table.select(*schema.names), f"{folder}/{name}", buckets)
    names = list(STATE_TABLES)
    for name, df in (extra or {}).items():
        df.write.parquet(f"{folder}/{name}")
        names.append(name)
    return PendingVersion(root, version, folder, names, run_ts, buckets, written, kept)


def commit(spark: SparkSession, pending: PendingVersion) -> State:
    """Make a written version the current state by writing its commit record."""
    parts = {name: pending.taken_over.get(name, []) + paths for name, paths in pending.written.items()}
    record = spark.createDataFrame(
        [(pending.version, pending.folder, pending.run_ts, datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0),
          pending.tables, pending.buckets, parts)], COMMIT_SCHEMA)
    record.coalesce(1).write.json(f"{pending.root}/commits/{pending.version:08d}-{_uuid.uuid4().hex}")
    return read_state(spark, pending.root)


def publish(spark: SparkSession, root: str, state: State, run_ts: datetime,
            extra: dict[str, DataFrame] | None = None) -> State:
    """Write a new version of the state and commit it (see ``write_version``)."""
    return commit(spark, write_version(spark, root, state, run_ts, extra))


def register_section_views(counters: DataFrame, names: dict[str, str] | None = None) -> None:
    """One temp view per section over the long counter table (reads skip the other sections).

    ``names`` gives the view name of a section; the default is ``stored_counters_<section>``.
    """
    for section in SECTIONS:
        name = (names or {}).get(section, f"stored_counters_{section}")
        counters.where(F.col("section") == section).createOrReplaceTempView(name)
