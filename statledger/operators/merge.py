"""Merges of a landing into the stored state, and keyed table maintenance.

The store has no in-place update: every merge is a keyed join that produces the
new version of a table (anti join plus union, or a full outer join), which the
caller then publishes (see ``statledger.plans.store``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statledger.functions.documents import converted_entries, parse_strict, stats_map
from statledger.model import (
    COUNTERS_SCHEMA,
    DOCUMENTS_SCHEMA,
    MAX_COUNTER,
    MAX_ID_LENGTH,
    MAX_KEY_LENGTH,
    MAX_NAME_LENGTH,
    PLAYERS_SCHEMA,
    STATE_KEYS,
)
from statledger.operators.landing import with_computed
from statledger.session import prepare

COUNTER_KEY = ["uuid", "section", "stat_key"]


# --------------------------------------------------------------------------
# The three merges of a sync


def upsert_players(players: DataFrame, seen: DataFrame, run_ts: Column) -> DataFrame:
    """Merge the ids seen in a landing into the registry.

    ``seen`` has one row per id with an accepted stat file: uuid and the name the
    landing's cache gives (or NULL).  A new id gets both timestamps ``run_ts``; a
    stored id keeps first_seen, gets last_seen ``run_ts`` and takes the new name
    only when it is not NULL.  Stored ids not seen are unchanged.
    """
    batch = seen.select("uuid", F.col("name").alias("_new_name"), F.lit(True).alias("_seen"))
    stored = players.withColumn("_stored", F.lit(True))
    merged = stored.join(batch, "uuid", "full")
    was_seen = F.coalesce(F.col("_seen"), F.lit(False))
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    return merged.select(
        "uuid",
        F.when(was_seen, F.coalesce(F.col("_new_name"), F.col("name"))).otherwise(F.col("name")).alias("name"),
        F.when(is_stored, F.col("first_seen")).otherwise(run_ts).alias("first_seen"),
        F.when(was_seen, run_ts).otherwise(F.col("last_seen")).alias("last_seen"))


def upsert_raw(documents: DataFrame, batch: DataFrame, run_ts: Column) -> DataFrame:
    """Replace the stored document of every id in ``batch`` (uuid, stats_json), stamped ``run_ts``."""
    fresh = batch.select("uuid", "stats_json", run_ts.alias("updated_at"))
    return documents.join(batch.select("uuid"), "uuid", "left_anti").unionByName(fresh)


def touched_sections(new_counters: DataFrame) -> DataFrame:
    """The (uuid, section) groups a landing replaces: those with at least one new counter."""
    return new_counters.select("uuid", "section").distinct()


def replace_sections(counters: DataFrame, new_counters: DataFrame, run_ts: Column) -> DataFrame:
    """Replace every touched (uuid, section) group whole; keep all other groups as stored.

    Keys that vanished from a touched section are deleted and values may fall.
    A section that is absent, empty or only invalid in the new document is not
    touched, so its stored rows stay.
    """
    kept = counters.join(touched_sections(new_counters), ["uuid", "section"], "left_anti")
    fresh = new_counters.select(*COUNTER_KEY, "stat_value", run_ts.alias("updated_at"))
    return kept.unionByName(fresh)


# --------------------------------------------------------------------------
# Audits of one landing against the store


def vanished_counter_keys(counters: DataFrame, new_counters: DataFrame) -> DataFrame:
    """Stored counters a merge deletes because their key vanished from a replaced section."""
    in_touched = counters.join(touched_sections(new_counters), ["uuid", "section"], "left_semi")
    vanished = in_touched.join(new_counters.select(*COUNTER_KEY), COUNTER_KEY, "left_anti")
    return vanished.select(*COUNTER_KEY, F.col("stat_value").alias("old_value"),
                           F.col("updated_at").alias("old_updated_at"))


def stale_sections(counters: DataFrame, states: DataFrame) -> DataFrame:
    """Stored sections a landing leaves in place although its document no longer supports them.

    ``states`` is the landing's per-copy ``section_states`` (uuid, section, state).
    """
    groups = (counters.groupBy("uuid", "section")
              .agg(F.count(F.lit(1)).alias("row_count"), F.max("updated_at").alias("last_updated")))
    return (groups.join(states.select("uuid", "section", "state"), ["uuid", "section"])
            .select("uuid", "section", "state", "row_count", "last_updated"))


def counter_regressions(counters: DataFrame, new_counters: DataFrame) -> DataFrame:
    """Counters whose value falls in a landing (a stats reset or a restored backup)."""
    old = counters.where(F.col("stat_value").isNotNull()).select(*COUNTER_KEY, F.col("stat_value").alias("old_value"))
    new = new_counters.select(*COUNTER_KEY, F.col("stat_value").alias("new_value"))
    return (old.join(new, COUNTER_KEY)
            .where(F.col("new_value") < F.col("old_value"))
            .select(*COUNTER_KEY, "old_value", "new_value",
                    (F.col("old_value") - F.col("new_value")).cast("decimal(20,0)").alias("fall")))


def document_counters(documents: DataFrame) -> DataFrame:
    """Counters a stored raw document supports, by the landing value rules."""
    prepare(documents.sparkSession)
    parsed = with_computed(documents.select("uuid", "stats_json"), "doc", parse_strict(F.col("stats_json")))
    with_stats = with_computed(parsed, "stats", stats_map(F.col("doc")))
    rows = with_stats.select("uuid", F.explode(converted_entries(F.col("stats"))).alias("e"))
    return (rows.where(F.col("e.kind") == "int")
            .select("uuid", F.col("e.section").alias("section"), F.col("e.stat_key").alias("stat_key"),
                    F.col("e.value").try_cast("decimal(20,0)").alias("doc_value")))


def raw_counter_mismatch(documents: DataFrame, counters: DataFrame) -> DataFrame:
    """Counters that disagree with the player's stored raw document."""
    from_doc = document_counters(documents)
    stored = (counters.dropDuplicates(COUNTER_KEY)
              .select(*COUNTER_KEY, F.col("stat_value").alias("counter_value"), F.lit(True).alias("_stored")))
    both = from_doc.withColumn("_in_doc", F.lit(True)).join(stored, COUNTER_KEY, "full")
    kind = (F.when(F.col("_in_doc").isNull(), "counters_only")
            .when(F.col("_stored").isNull(), "document_only")
            .when(F.col("counter_value").isNull() | (F.col("counter_value") != F.col("doc_value")), "different"))
    return (both.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select(*COUNTER_KEY, "kind", "doc_value", "counter_value"))


# --------------------------------------------------------------------------
# Table maintenance


def cascade_delete(players: DataFrame, documents: DataFrame, counters: DataFrame,
                   doomed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the ids in ``doomed`` (uuid) from all three tables together."""
    ids = doomed.select("uuid").distinct()
    return tuple(t.join(ids, "uuid", "left_anti") for t in (players, documents, counters))


def rekey_collisions(tables: tuple[DataFrame, ...], mapping: DataFrame) -> DataFrame:
    """Rows of ``mapping`` (old_uuid, new_uuid) whose new id is already taken.

    An id is taken if any of ``tables`` has it, even if that player is moved away as well,
    or if two old ids are to get it.
    """
    present = tables[0].select(F.col("uuid").alias("new_uuid"))
    for table in tables[1:]:
        present = present.unionByName(table.select(F.col("uuid").alias("new_uuid")))
    taken = mapping.where("old_uuid <> new_uuid").join(present, "new_uuid", "left_semi")
    shared = (mapping.groupBy("new_uuid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .join(mapping, "new_uuid"))
    return taken.select("old_uuid", "new_uuid").unionByName(shared.select("old_uuid", "new_uuid"))


def cascade_rekey(players: DataFrame, documents: DataFrame, counters: DataFrame,
                  mapping: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replace ids per ``mapping`` (old_uuid, new_uuid) in all three tables; other columns unchanged."""
    m = mapping.select(F.col("old_uuid").alias("uuid"), "new_uuid")

    def rekey(table: DataFrame) -> DataFrame:
        cols = [F.coalesce(F.col("new_uuid"), F.col("uuid")).alias("uuid") if c == "uuid" else F.col(c)
                for c in table.columns]
        return table.join(m, "uuid", "left").select(*cols)

    return rekey(players), rekey(documents), rekey(counters)


def rekey_report(documents: DataFrame, counters: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per mapped player: how many stored documents and counters move."""
    m = mapping.select(F.col("old_uuid").alias("uuid"), "new_uuid")
    docs = documents.groupBy("uuid").agg(F.count(F.lit(1)).alias("documents"))
    rows = counters.groupBy("uuid").agg(F.count(F.lit(1)).alias("counters"))
    return (m.join(docs, "uuid", "left").join(rows, "uuid", "left")
            .select(F.col("uuid").alias("old_uuid"), "new_uuid",
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
                    F.coalesce("counters", F.lit(0)).cast("bigint").alias("counters")))


# Default of each state column when an older table lacks it: timestamps take the
# run time, documents and values NULL, keys the empty string.
def column_default(field: T.StructField, run_ts: Column) -> Column:
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        return run_ts.cast(field.dataType)
    if field.name == "stat_key":
        return F.lit("")
    return F.lit(None).cast(field.dataType)


def evolve_schema(table: DataFrame, schema: T.StructType, run_ts: Column) -> DataFrame:
    """Add every column of ``schema`` missing from ``table`` with its default.

    Existing columns keep their values and types; nothing is dropped, renamed or
    retyped, and a table that is already current is returned unchanged.
    """
    present = set(table.columns)
    missing = [f for f in schema.fields if f.name not in present]
    if not missing:
        return table
    return table.withColumns({f.name: column_default(f, run_ts) for f in missing})


STATE_SCHEMAS = {
    "player_registry": PLAYERS_SCHEMA,
    "stored_documents": DOCUMENTS_SCHEMA,
    "stored_counters": COUNTERS_SCHEMA,
}


# --------------------------------------------------------------------------
# Declared rules as a data check


def _violation(df: DataFrame, table: str, rule: str | Column, source_id: Column | None, uuid: Column,
               detail: Column | None) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        (source_id if source_id is not None else F.lit(None)).cast("bigint").alias("source_id"),
        uuid.cast("string").alias("uuid"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))


def landing_violations(classified: DataFrame) -> DataFrame:
    """Rule violations in stat-file copies that are otherwise usable (accepted or rejected for limits)."""
    usable = classified.where(F.col("reason").isNull() | (F.col("reason") == "limits"))
    max_counter = F.lit(str(MAX_COUNTER)).cast("decimal(38,0)")
    numbers = F.filter("entries", lambda e: e["kind"].isin("int", "overflow"))
    out_of_range = F.filter(numbers, lambda e: (e["kind"] == "overflow") | (e["value"] < 0) | (e["value"] > max_counter))
    long_keys = F.filter(numbers, lambda e: F.length(e["stat_key"]) > MAX_KEY_LENGTH)
    long_id = F.filter(F.array("uuid"), lambda i: F.length(i) > MAX_ID_LENGTH)

    def broken(rule: str, details: Column) -> Column:
        return F.transform(details, lambda d: F.struct(F.lit(rule).alias("rule"), d.alias("detail")))

    # All rules in one pass over the copies, so that each document is parsed once.
    found = F.concat(broken("id_length", long_id), broken("value_range", out_of_range["stat_key"]),
                     broken("key_length", long_keys["stat_key"]))
    rows = usable.select("file_id", "uuid", F.explode(found).alias("v"))
    return _violation(rows, "stat_files", F.col("v.rule"), F.col("file_id"), F.col("uuid"), F.col("v.detail"))


def cache_violations(cache_entries: DataFrame) -> DataFrame:
    """Usable name-cache entries whose name is longer than the store allows."""
    long_names = cache_entries.where(F.length("name") > MAX_NAME_LENGTH)
    return _violation(long_names, "name_caches", "name_length", F.col("cache_id"), F.col("uuid"), F.col("name"))


def state_violations(players: DataFrame, documents: DataFrame, counters: DataFrame,
                     names: tuple[str, str, str] = ("player_registry", "stored_documents", "stored_counters")
                     ) -> DataFrame:
    """Duplicate keys, NULL keys and orphans in the three state tables."""
    tables = dict(zip(names, (players, documents, counters)))
    keys = dict(zip(names, (STATE_KEYS["player_registry"], STATE_KEYS["stored_documents"],
                            STATE_KEYS["stored_counters"])))
    out = None
    for name, table in tables.items():
        key = list(keys[name])
        dups = (table.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
        parts = [_violation(dups, name, "duplicate_key", None, F.col("uuid"), None)]
        for k in key:
            parts.append(_violation(table.where(F.col(k).isNull()), name, "null_key", None, F.col("uuid"), F.lit(k)))
        if name != names[0]:
            orphans = table.join(players.select("uuid").where(F.col("uuid").isNotNull()).distinct(),
                                 "uuid", "left_anti").where(F.col("uuid").isNotNull())
            parts.append(_violation(orphans, name, "orphan", None, F.col("uuid"), None))
        for p in parts:
            out = p if out is None else out.unionByName(p)
    return out


def check_constraints(classified: DataFrame, cache_entries: DataFrame, players: DataFrame,
                      documents: DataFrame, counters: DataFrame) -> DataFrame:
    """Every violation of the store's declared rules in landings, caches and stored tables."""
    return (landing_violations(classified)
            .unionByName(cache_violations(cache_entries))
            .unionByName(state_violations(players, documents, counters)))
