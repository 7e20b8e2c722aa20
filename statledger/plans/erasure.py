"""Erase players for good: from the stored tables, the landed files and the name caches.

Deleting a player from the store alone doesn't last, because the next full sync reads
their files again.  These jobs write cleaned copies of everything that names the player.
The old tables and the old store stay as they are until their owner deletes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime
from json import JSONDecoder

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from statledger.functions.documents import is_string, parse_strict
from statledger.operators.landing import with_computed
from statledger.plans.store import STATE_TABLES, State, latest_commit, publish, read_state
from statledger.plans.sync import settled
from statledger.session import prepare, shared_dir

_SPACE = re.compile(r"[ \t\r\n]*")


def owner(path: Column) -> Column:
    """The player a landed file belongs to: its file name up to the first dot, in whatever folder it lies."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)


def without_elements(text: str, gone: Iterable[int]) -> str:
    """A JSON array without the elements at the positions ``gone``; the others stay exactly as written."""
    decoder = JSONDecoder(strict=False, parse_int=str, parse_float=str)  # values are only skipped over
    gone, kept, pos = set(gone), [], 0
    at = _SPACE.match(text, text.index("[") + 1).end()
    while text[at] != "]":
        end = decoder.raw_decode(text, at)[1]
        if pos not in gone:
            kept.append(text[at:end])
        at = _SPACE.match(text, end).end()
        if text[at] == ",":
            at = _SPACE.match(text, at + 1).end()
        pos += 1
    return f"[{','.join(kept)}]"


@F.pandas_udf(StringType())
def _shortened(texts: pd.Series, gone: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else without_elements(t, g) for t, g in zip(texts, gone)], dtype=object)


def erase_from_caches(name_caches: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The caches without the entries of ``ids``, and (cache_id, gone) for each cache that had some.

    A cache that isn't exactly one JSON array can't be cleaned and is left out.  Caches without
    an erased player keep their text.  ``gone`` holds the positions of the removed entries.
    """
    prepare(name_caches.sparkSession)
    shared_dir(name_caches.sparkSession)
    listed = with_computed(name_caches, "_entries", F.try_variant_get(parse_strict(F.col("text")), "$", "array<variant>"))
    listed = listed.where("_entries IS NOT NULL")
    player = F.variant_get("entry", "$.uuid", "variant")
    hits = (listed.select("cache_id", F.posexplode("_entries").alias("pos", "entry"))
            .select("cache_id", "pos", F.when(is_string(player), F.try_variant_get(player, "$", "string")).alias("uuid"))
            .join(ids, "uuid", "left_semi")
            .groupBy("cache_id").agg(F.collect_list("pos").alias("gone")).checkpoint())
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        _shortened(F.when(F.col("gone").isNotNull(), F.col("text")), "gone"))
    cleaned = listed.drop("_entries").join(hits, "cache_id", "left").withColumn("text", text)
    return cleaned.select(*name_caches.columns), hits


def erase_players(spark: SparkSession, tables: dict[str, DataFrame], requests: DataFrame, out_dir: str) -> DataFrame:
    """Write the five ``tables`` (by name) to ``out_dir`` without the players in ``requests`` (uuid).

    Rows of the stored tables and landed files of an erased player are deleted, backups and
    copies in subfolders included; name caches lose the player's entries.  Ids compare exactly.
    Returns per table how many of its rows were kept unchanged, changed and deleted.
    """
    ids = requests.select("uuid").where("uuid IS NOT NULL").distinct()
    caches, hits = erase_from_caches(tables["name_caches"], ids)
    # Only file ids meet the requests, so texts are read once and shuffled only if very many files go.
    files = tables["stat_files"]
    erased = files.select("file_id", owner(F.col("path")).alias("uuid")).join(ids, "uuid", "left_semi").select("file_id")
    cleaned = {"stat_files": files.join(erased, "file_id", "left_anti"), "name_caches": caches,
               **{name: tables[name].join(ids, "uuid", "left_anti") for name in STATE_TABLES}}
    report = []
    for name, table in cleaned.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        table.select(*tables[name].columns).write.parquet(path)
        kept = spark.read.schema(tables[name].schema).parquet(path).count()
        changed = hits.count() if name == "name_caches" else 0
        report.append((name, kept - changed, changed, tables[name].count() - kept))
    return spark.createDataFrame(report, "table_name string, rows_unchanged bigint, rows_changed bigint, rows_deleted bigint")


def erase_from_store(spark: SparkSession, store_root: str, requests: DataFrame, new_root: str, run_ts: datetime) -> State:
    """Write the current state of a store to a new store without the players in ``requests``.

    Every table of the current version is cleaned, its quarantine and history included, and no
    earlier version is taken over, so the new store holds no erased id.  Files applied so far
    stay applied.
    """
    commit = latest_commit(spark, store_root)
    if commit is None:
        raise ValueError(f"no committed state in {store_root}")
    ids = requests.select("uuid").where("uuid IS NOT NULL").distinct()
    tables = {name: spark.read.parquet(f"{commit.folder}/{name}") for name in commit.tables if name not in STATE_TABLES}
    tables |= zip(STATE_TABLES, read_state(spark, store_root).tables())
    tables = {name: t.join(ids, "uuid", "left_anti").select(*t.columns) if "uuid" in t.columns else t for name, t in tables.items()}
    others = {name: t for name, t in tables.items() if name not in STATE_TABLES}
    return publish(spark, new_root, State(*(tables[name] for name in STATE_TABLES)), run_ts,
                   {**others, **settled(spark, store_root)})
