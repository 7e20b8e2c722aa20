"""Landing-side operators: classify copies, extract counters, audit deliveries.

All of them start from ``classify_copies``: the counting copy of each stat file
in each landing, parsed once, with its converted entries and the
first reason (if any) it cannot be used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statledger.functions.arith import elapsed_micros
from statledger.functions.documents import (
    converted_entries,
    each_section,
    has_non_finite_number,
    plain_entries,
    plain_stats,
    reject_reason,
    repeats_a_key,
    section_state,
    stats_map,
    unwrap_value,
    wrap_text,
)
from statledger.session import prepare, shared_dir
from statledger.model import COUNTER_TYPE, MAX_ID_LENGTH, MAX_KEY_LENGTH, MAX_NAME_LENGTH, RUN_INTERVAL_HOURS, SECTION_PREFIX, SECTIONS
from statledger.sources.landings import STAT_FILE_PATH, counting_copies, is_stat_file, name_cache_entries

_RUN_INTERVAL_MICROS = RUN_INTERVAL_HOURS * 3600 * 1_000_000


def is_late(snapshot_ts: F.Column, landed_at: F.Column) -> F.Column:
    """A copy is late when it landed after the next scheduled run had started."""
    return landed_at > snapshot_ts + F.expr(f"INTERVAL {RUN_INTERVAL_HOURS} HOURS")


def with_computed(df: DataFrame, name: str, value: F.Column) -> DataFrame:
    """Add column ``name`` computed exactly once per row.

    A single-row generator keeps the optimizer from inlining an expensive
    expression into every later filter and projection that reads the column.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def read_copies(copies: DataFrame) -> DataFrame:
    """Parse and judge copies that carry ``text`` and ``uuid``, one verdict per row.

    Adds reason (NULL when the copy is usable) and the counters in one of two forms: ``plain`` (see
    ``plain_stats``) for plain documents, which are read straight into counters, and ``converted``
    (see ``converted_entries``) for all others, which are parsed into a variant and converted
    value by value; ``_stats`` holds their stats object.  Each step is computed once per row.
    """
    prepare(copies.sparkSession)
    read = with_computed(copies, "_read", plain_stats(F.col("text")))
    sorted_out = with_computed(read, "plain", F.when(~repeats_a_key(F.col("_read")), F.col("_read"))).drop("_read")
    is_plain = F.col("plain").isNotNull()
    wrapped = with_computed(sorted_out, "_wrapped", F.when(~is_plain, wrap_text(F.col("text"))))
    parsed = with_computed(wrapped, "_doc", unwrap_value(F.col("_wrapped"))).drop("_wrapped")
    # The verdict reads the text for the last time here, so only jobs that return it carry it on.
    flagged = parsed.withColumns({
        "_unreadable": F.col("text").isNull(),
        "_non_finite": F.when(~is_plain & F.col("_doc").isNull() & F.col("text").isNotNull(),
                              has_non_finite_number(F.col("text"))),
    })
    flagged = with_computed(flagged, "_stats", stats_map(F.col("_doc")))
    judged = with_computed(flagged, "converted", F.when(~is_plain, converted_entries(F.col("_stats"))))
    unreadable_text = F.when(~F.col("_unreadable"), F.lit(""))
    reason = (F.when(is_plain, F.when(F.length("uuid") > MAX_ID_LENGTH, "limits"))
              .otherwise(reject_reason(unreadable_text, F.col("_doc"), F.col("uuid"), F.col("converted"),
                                       F.coalesce(F.col("_non_finite"), F.lit(False)))))
    return with_computed(judged, "reason", reason).drop("_doc", "_unreadable", "_non_finite")


def judge(copies: DataFrame) -> DataFrame:
    """``copies`` with their verdict and all their counters in one form.

    Adds stats (map of the stats object), entries (converted entries of the nine
    sections) and reason (NULL when the copy is usable); see ``read_copies``.
    """
    judged = with_computed(read_copies(copies), "entries", F.coalesce(plain_entries(F.col("plain")), "converted"))
    # Few jobs read the stats themselves, so those of plain documents are made only when asked for.
    stats = F.coalesce("_stats", F.transform_values("plain", lambda _, section: F.to_variant_object(section)))
    return judged.withColumn("stats", stats).drop("plain", "converted", "_stats")


def stored_text() -> F.Column:
    """``stats_json``: an accepted copy's text as it landed, which is one valid JSON value; else NULL."""
    return F.when(F.col("reason").isNull(), F.col("text")).alias("stats_json")


def classify_copies(stat_files: DataFrame) -> DataFrame:
    """The counting copy of every stat file per landing, parsed and judged.

    Columns: snapshot_ts, uuid, path, file_id, landed_at, text, stats,
    entries and reason (see ``judge``).  Superseded copies are dropped before
    parsing, so each counting document is parsed once.
    """
    return judge(counting_copies(stat_files))


def judged_landing_rows(stat_files: DataFrame) -> DataFrame:
    """Every landed row, stat files judged, in a variant-free form fit for storage.

    Columns: file_id, snapshot_ts, landed_at, path, is_stat_file, uuid, reason,
    stats_json (accepted copies only) and entries.  Works on streaming input: a
    copy's verdict depends on nothing but its own text and id.
    """
    rows = (stat_files
            .withColumn("is_stat_file", is_stat_file(F.col("path")))
            .withColumn("uuid", F.when(F.col("is_stat_file"), F.regexp_extract("path", STAT_FILE_PATH, 1)))
            .withColumn("text", F.when(F.col("is_stat_file"), F.col("text"))))
    return judge(rows).select(
        "file_id", "snapshot_ts", "landed_at", "path", "is_stat_file", "uuid",
        F.when(F.col("is_stat_file"), F.col("reason")).alias("reason"),
        stored_text(),
        "entries")


def counting_judged(judged_rows: DataFrame) -> DataFrame:
    """The counting copy per landing and stat-file path among judged rows."""
    latest = Window.partitionBy("uuid", "snapshot_ts").orderBy(F.desc("landed_at"), F.desc("file_id"))
    return (judged_rows.where(F.col("is_stat_file"))
            .repartition("uuid")  # as in ``counting_copies``, jobs that follow a player need no second shuffle
            .withColumn("_copy_rank", F.row_number().over(latest))
            .where(F.col("_copy_rank") == 1)
            .drop("_copy_rank"))


def parsed_copies(stat_files: DataFrame, *columns: str | F.Column) -> DataFrame:
    """``snapshot_ts``, ``uuid``, ``reason`` and ``columns`` of the judged counting copies, checkpointed.

    For jobs that read the verdicts in several branches: the documents are
    parsed by one job, only what the branches need is written to the shared
    checkpoint folder, and every branch reads that instead of parsing again.
    """
    shared_dir(stat_files.sparkSession)
    return classify_copies(stat_files).select("snapshot_ts", "uuid", "reason", *columns).checkpoint()


def accepted_copies(stat_files: DataFrame) -> DataFrame:
    """Classified copies that are accepted."""
    return classify_copies(stat_files).where(F.col("reason").isNull())


def counters_of(accepted: DataFrame) -> DataFrame:
    """Long counter rows of accepted copies: snapshot_ts, uuid, section, stat_key, stat_value."""
    return (accepted
            .select("snapshot_ts", "uuid", F.explode("entries").alias("e"))
            .where(F.col("e.kind") == "int")
            .select("snapshot_ts", "uuid",
                    F.col("e.section").alias("section"),
                    F.col("e.stat_key").alias("stat_key"),
                    F.col("e.value").cast("decimal(20,0)").alias("stat_value")))


def section_counters(accepted: DataFrame) -> DataFrame:
    """Each section with counters of each accepted copy: snapshot_ts, uuid, section and ``held``, its keys and values."""
    def own(section: F.Column) -> F.Column:
        kept = F.filter("entries", lambda e: (e["section"] == section) & (e["kind"] == "int"))
        held = F.transform(kept, lambda e: F.struct(e["stat_key"].alias("stat_key"), e["value"].cast(COUNTER_TYPE).alias("stat_value")))
        return F.struct(section.alias("section"), held.alias("held"))

    return accepted.select("snapshot_ts", "uuid", F.inline(each_section(own))).where(F.size("held") > 0)


def touched_sections(accepted: DataFrame) -> DataFrame:
    """The sections of ``section_counters`` without their counters: snapshot_ts, uuid, section."""
    names = F.transform(F.filter("entries", lambda e: e["kind"] == "int"), lambda e: e["section"])
    return accepted.select("snapshot_ts", "uuid", F.explode(F.array_distinct(names)).alias("section"))


def last_words(copies: DataFrame) -> DataFrame:
    """Judged counting copies with only what is left of them once all their landings are applied in order.

    ``entries`` keeps the sections that no later accepted copy of the player has counters for, and
    ``stats_json`` is kept for the player's latest accepted copy; every copy keeps its verdict.
    ``copies`` has either ``entries`` and ``stats_json`` or the columns of ``read_copies``.  Those are
    put in order by their texts alone, which take far less memory than parsed counters, and the few
    copies that leave anything are read again.
    """
    raw = "plain" in copies.columns
    entries, text = ("converted", F.col("text")) if raw else ("entries", F.col("stats_json"))
    names = F.array_distinct(F.transform(F.filter(entries, lambda e: e["kind"] == "int"), lambda e: e["section"]))
    if raw:
        filled = F.map_keys(F.map_filter("plain", lambda _, counters: F.size(counters) > 0))
        names = F.coalesce(F.transform(filled, lambda name: F.substring(name, len(SECTION_PREFIX) + 1, MAX_KEY_LENGTH)), names)
    bits = F.create_map(*(F.lit(x) for i, section in enumerate(SECTIONS) for x in (section, 1 << i)))
    accepted = F.col("reason").isNull()
    touched = F.when(accepted, F.aggregate(names, F.lit(0), lambda seen, name: seen.bitwiseOR(bits[name])))
    later = Window.partitionBy("uuid").orderBy(F.desc("snapshot_ts")).rowsBetween(Window.unboundedPreceding, -1)
    marked = (with_computed(copies, "_touched", touched).drop("plain", "converted", "_stats")
              .withColumns({"_later": F.coalesce(F.bit_or("_touched").over(later), F.lit(0)),
                            "_is_last": accepted & F.count("_touched").over(later).eqNullSafe(0)}))

    if raw:
        leaves = F.col("_is_last") | (F.col("_touched").bitwiseAND(F.bitwise_not("_later")) != 0)
        marked = (read_copies(marked.withColumn("text", F.when(leaves, F.col("text"))).withColumnRenamed("reason", "_verdict"))
                  .drop("reason").withColumnRenamed("_verdict", "reason"))

    def kept(section: F.Column) -> F.Column:
        return bits[section].bitwiseAND(F.col("_later")) == 0

    left = F.filter(entries, lambda e: kept(e["section"]))
    if raw:
        own = F.map_filter("plain", lambda name, _: kept(F.substring(name, len(SECTION_PREFIX) + 1, MAX_KEY_LENGTH)))
        left = F.coalesce(plain_entries(own), left)
    return marked.select("snapshot_ts", "uuid", "path", "file_id", "reason", F.when(F.col("_is_last"), text).alias("stats_json"),
                         F.when(accepted, left).alias("entries"))


def landing_counters(stat_files: DataFrame) -> DataFrame:
    """Every accepted stat file of every landing as long counter rows."""
    return counters_of(accepted_copies(stat_files))


def reject_documents(stat_files: DataFrame) -> DataFrame:
    """Quarantine report: each rejected counting copy with its first reason."""
    return (classify_copies(stat_files)
            .where(F.col("reason").isNotNull())
            .select("file_id", "snapshot_ts", "uuid", "reason"))


def raw_documents(stat_files: DataFrame) -> DataFrame:
    """Each accepted document as it landed: unknown fields and numbers of any length included."""
    return accepted_copies(stat_files).select("snapshot_ts", "uuid", stored_text())


def cache_names(name_caches: DataFrame) -> DataFrame:
    """Per landing and id, the name the cache gives: the last usable entry wins.

    Entries with names over the store's length limit are ignored.  Copies are
    ordered by landed_at then cache_id, entries within a copy by position; the
    winning name may be NULL.
    """
    entries = name_cache_entries(name_caches).where(
        F.col("name").isNull() | (F.length("name") <= MAX_NAME_LENGTH))
    return (entries
            .groupBy("snapshot_ts", "uuid")
            .agg(F.max_by("name", F.struct("landed_at", "cache_id", "pos")).alias("name")))


def duplicate_deliveries(stat_files: DataFrame) -> DataFrame:
    """Paths copied more than once into one landing, and the copy that counts.

    Texts are compared through their SHA-256 digests so that the aggregation
    shuffles fixed-size values rather than whole documents.
    """
    return (stat_files
            .select("snapshot_ts", "path", "file_id", "landed_at",
                    F.sha2("text", 256).alias("digest"))
            .groupBy("snapshot_ts", "path")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("digest").alias("distinct_texts"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"),
                 F.max_by("file_id", F.struct("landed_at", "file_id")).alias("kept_file_id"))
            .where(F.col("copies") >= 2))


def late_copies(stat_files: DataFrame) -> DataFrame:
    """Copies that landed after the next run had started, with delay and runs missed."""
    late = stat_files.where(is_late(F.col("snapshot_ts"), F.col("landed_at")))
    micros = elapsed_micros(F.col("snapshot_ts"), F.col("landed_at"))
    return late.select(
        "file_id", "snapshot_ts", "path", "landed_at",
        F.call_function("div", micros, F.lit(1_000_000)).alias("delay_seconds"),
        F.floor(micros / F.lit(_RUN_INTERVAL_MICROS)).cast("bigint").alias("runs_missed"))


def landing_summary(stat_files: DataFrame, name_caches: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Per-landing delivery report: copies, ignored, superseded, accepted, rejected, named, late.

    ``classified`` (counting copies with snapshot_ts, uuid, reason) may be passed
    when the copies were already judged, as the streaming report does.
    """
    deliveries = (stat_files
                  .groupBy("snapshot_ts")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.count_if(~is_stat_file(F.col("path"))).alias("ignored"),
                       F.count_if(is_stat_file(F.col("path"))).alias("stat_copies"),
                       F.count_if(is_late(F.col("snapshot_ts"), F.col("landed_at"))).alias("late"),
                       F.max("landed_at").alias("last_landed_at")))
    if classified is None:
        classified = parsed_copies(stat_files)
    classified = classified.select("snapshot_ts", "uuid", "reason")
    verdicts = (classified.groupBy("snapshot_ts")
                .agg(F.count_if(F.col("reason").isNull()).alias("accepted"),
                     F.count_if(F.col("reason").isNotNull()).alias("rejected")))
    named = (classified.where(F.col("reason").isNull())
             .join(cache_names(name_caches).where(F.col("name").isNotNull()), ["snapshot_ts", "uuid"])
             .groupBy("snapshot_ts")
             .agg(F.count(F.lit(1)).alias("players_named")))
    report = deliveries.join(verdicts, "snapshot_ts", "left").join(named, "snapshot_ts", "left")
    accepted = F.coalesce(F.col("accepted"), F.lit(0))
    rejected = F.coalesce(F.col("rejected"), F.lit(0))
    return report.select(
        "snapshot_ts", "copies", "ignored",
        (F.col("stat_copies") - accepted - rejected).alias("superseded"),
        accepted.alias("accepted"), rejected.alias("rejected"),
        F.coalesce(F.col("players_named"), F.lit(0)).alias("players_named"),
        "late", "last_landed_at")


def unknown_sections(stat_files: DataFrame) -> DataFrame:
    """Fields under ``stats`` of accepted files that yield no counters, with file and player counts."""
    known = [SECTION_PREFIX + s for s in SECTIONS]
    fields = (accepted_copies(stat_files)
              .select("uuid", F.explode("stats").alias("section_field", "value")))
    kind = (F.when(~F.col("section_field").isin(known), "unknown")
            .when(F.try_variant_get("value", "$", "map<string,variant>").isNull(), "not_object"))
    return (fields.withColumn("kind", kind)
            .where(F.col("kind").isNotNull())
            .groupBy("section_field", "kind")
            .agg(F.count(F.lit(1)).alias("files"), F.count_distinct("uuid").alias("players")))


def dropped_counter_entries(stat_files: DataFrame) -> DataFrame:
    """Entries of accepted files dropped because their value is not an integer."""
    return (accepted_copies(stat_files)
            .select("snapshot_ts", "uuid", F.explode("entries").alias("e"))
            .where(F.col("e.kind").isin("string", "null", "array", "object"))
            .select("snapshot_ts", "uuid",
                    F.col("e.section").alias("section"),
                    F.col("e.stat_key").alias("stat_key"),
                    F.col("e.kind").alias("value_type")))


def section_states(accepted: DataFrame) -> DataFrame:
    """Per accepted copy and section without counters, why: absent, empty, not_object, invalid.

    Columns: snapshot_ts, uuid, section, state.
    """
    states = each_section(lambda s: F.struct(s.alias("section"), section_state(F.col("stats"), s).alias("state")))
    return (accepted
            .select("snapshot_ts", "uuid", F.explode(states).alias("s"))
            .where(F.col("s.state").isNotNull())
            .select("snapshot_ts", "uuid", F.col("s.section").alias("section"), F.col("s.state").alias("state")))


def compact_landings(stat_files: DataFrame) -> DataFrame:
    """One current document per player: the latest accepted file and how many landings had one."""
    accepted = accepted_copies(stat_files).select("uuid", "snapshot_ts", "file_id", "text")
    latest = (accepted.groupBy("uuid")
              .agg(F.max_by(F.struct("snapshot_ts", "file_id", "text"), F.col("snapshot_ts")).alias("latest"),
                   F.count(F.lit(1)).alias("files")))
    return latest.select("uuid", "latest.snapshot_ts", "latest.file_id", "latest.text", "files")
