"""Runnable jobs: each reads the tables of a data folder and returns its result.

``data_dir`` holds one Parquet table per name (``stat_files``, ``name_caches``,
``player_registry``, ``stored_documents``, ``stored_counters``).  Reports over the
stored state also take a published ``State`` in its place, as ``read_state`` of
``statledger.plans.store`` returns it.  Activity reports are evaluated ``as_of`` a
point in time, by default now.

Jobs that write (syncs, compaction, cascades) take a ``store_root``; by default
they use a new folder under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statledger.functions.arith import ts_literal
from statledger.model import TABLE_SCHEMAS
from statledger.operators import activity, history, landing, merge, reports
from statledger.plans import erasure
from statledger.plans import store as store_mod
from statledger.plans import sync as sync_mod
from statledger.plans import views
from statledger.session import prepare, scratch_path
from statledger.sources.landings import name_cache_entries, scan_name_cache as _scan_name_cache
from statledger.sources.landings import scan_stat_files as _scan_stat_files
from statledger.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str | store_mod.State, name: str) -> DataFrame:
    prepare(spark)
    if isinstance(data_dir, store_mod.State):
        return dict(zip(store_mod.STATE_TABLES, data_dir.tables()))[name]
    return read_table(spark, data_dir, name)


def report_time(as_of: datetime | None = None) -> Column:
    """``as_of`` as a column; by default the time of the call, in UTC like all stored times."""
    return ts_literal(as_of or _now())


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def _state(spark, data_dir):
    return (_read(spark, data_dir, "player_registry"), _read(spark, data_dir, "stored_documents"),
            _read(spark, data_dir, "stored_counters"))


def _first_landing_value(spark: SparkSession, data_dir: str) -> datetime:
    return _read(spark, data_dir, "stat_files").agg(F.min("snapshot_ts")).first()[0]


# --------------------------------------------------------------------------
# Reports over the stored state


def player_summary(spark, data_dir, as_of=None):
    return reports.player_summary(_read(spark, data_dir, "player_registry"), report_time(as_of))


def active_players(spark, data_dir, as_of=None):
    return reports.active_players(_read(spark, data_dir, "player_registry"), report_time(as_of))


def lapsed_players(spark, data_dir, as_of=None):
    return reports.lapsed_players(_read(spark, data_dir, "player_registry"), report_time(as_of))


def activity_status_counts(spark, data_dir, as_of=None):
    return reports.activity_status_counts(_read(spark, data_dir, "player_registry"),
                                          report_time(as_of))


def most_active(spark, data_dir, as_of=None):
    return reports.most_active(_read(spark, data_dir, "player_registry"), report_time(as_of))


def new_players(spark, data_dir, as_of=None):
    return reports.new_players(_read(spark, data_dir, "player_registry"), report_time(as_of))


def active_new_players(spark, data_dir, as_of=None):
    return reports.active_new_players(_read(spark, data_dir, "player_registry"),
                                      report_time(as_of))


def joins_per_day(spark, data_dir):
    return reports.joins_per_day(_read(spark, data_dir, "player_registry"))


def namesakes(spark, data_dir):
    return reports.namesakes(_read(spark, data_dir, "player_registry"))


def _pc(spark, data_dir):
    return _read(spark, data_dir, "player_registry"), _read(spark, data_dir, "stored_counters")


def player_stats_count(spark, data_dir):
    return reports.player_stats_count(*_pc(spark, data_dir))


def stats_count_by_mined(spark, data_dir):
    return reports.stats_count_by_mined(*_pc(spark, data_dir))


def player_mining_totals(spark, data_dir):
    return reports.player_mining_totals(*_pc(spark, data_dir))


def player_kill_totals(spark, data_dir):
    return reports.player_kill_totals(*_pc(spark, data_dir))


def top_miners(spark, data_dir, n=100):
    return reports.top_miners(*_pc(spark, data_dir), n)


def top_warriors(spark, data_dir, n=100):
    return reports.top_warriors(*_pc(spark, data_dir), n)


def top_crafters(spark, data_dir, n=100):
    return reports.top_crafters(*_pc(spark, data_dir), n)


def top_10_miners(spark, data_dir):
    return reports.top_10_miners(*_pc(spark, data_dir))


def diamond_miners(spark, data_dir):
    return reports.diamond_miners(*_pc(spark, data_dir))


def all_diamond_miners(spark, data_dir, as_of=None):
    """The diamond miners read by SQL through the registered report view."""
    players, counters = _pc(spark, data_dir)
    views.register_report_views(spark, players, counters, report_time(as_of))
    return spark.sql("SELECT * FROM v_diamond_miners")


def player_comprehensive(spark, data_dir):
    return reports.player_comprehensive(*_pc(spark, data_dir))


def player_comprehensive_fanout(spark, data_dir):
    return reports.player_comprehensive(*_pc(spark, data_dir), join_fanout=True)


def player_profile(spark, data_dir, names: Iterable[str]):
    return reports.player_profile(*_pc(spark, data_dir), names)


def compare_players(spark, data_dir, names: Iterable[str]):
    return reports.player_profile(*_pc(spark, data_dir), names)


def player_section_detail(spark, data_dir, name: str, section: str = "mined"):
    return reports.player_section_detail(*_pc(spark, data_dir), name, section)


def deaths_for_player(spark, data_dir, name: str):
    return reports.deaths_for_player(*_pc(spark, data_dir), name)


def player_deaths(spark, data_dir):
    return reports.player_deaths(*_pc(spark, data_dir))


def playtime_hours(spark, data_dir):
    return reports.playtime_hours(*_pc(spark, data_dir))


def section_totals(spark, data_dir):
    return reports.section_totals(*_pc(spark, data_dir))


def section_leaderboards(spark, data_dir, n=100):
    return reports.section_leaderboards(*_pc(spark, data_dir), n)


def mining_ranks(spark, data_dir):
    return reports.mining_ranks(*_pc(spark, data_dir))


def favorite_block(spark, data_dir):
    return reports.favorite_block(*_pc(spark, data_dir))


def kill_death_ratio(spark, data_dir):
    return reports.kill_death_ratio(*_pc(spark, data_dir))


def _counters(spark, data_dir):
    return _read(spark, data_dir, "stored_counters")


def popular_items_mined(spark, data_dir):
    return reports.popular_items_mined(_counters(spark, data_dir))


def popular_mobs_killed(spark, data_dir):
    return reports.popular_mobs_killed(_counters(spark, data_dir))


def top_20_blocks(spark, data_dir):
    return reports.top_20_blocks(_counters(spark, data_dir))


def top_10_mobs(spark, data_dir):
    return reports.top_10_mobs(_counters(spark, data_dir))


def most_killed_mob(spark, data_dir):
    return reports.most_killed_mob(_counters(spark, data_dir))


def deadliest_causes(spark, data_dir):
    return reports.deadliest_causes(_counters(spark, data_dir))


def key_popularity(spark, data_dir):
    return reports.key_popularity(_counters(spark, data_dir))


def section_overview(spark, data_dir):
    return reports.section_overview(_counters(spark, data_dir))


def approx_key_reach(spark, data_dir):
    return reports.approx_key_reach(_counters(spark, data_dir))


def approx_playtime_quantiles(spark, data_dir):
    return reports.approx_playtime_quantiles(_counters(spark, data_dir))


def register_report_views(spark, data_dir, as_of=None):
    """Register the fourteen report views and one counter view per section; list row counts."""
    players, counters = _pc(spark, data_dir)
    return views.register_report_views(spark, players, counters, report_time(as_of))


# --------------------------------------------------------------------------
# Landings


def _files(spark, data_dir):
    return _read(spark, data_dir, "stat_files")


def scan_stat_files(spark, data_dir):
    return _scan_stat_files(_files(spark, data_dir))


def scan_name_cache(spark, data_dir):
    return _scan_name_cache(_read(spark, data_dir, "name_caches"))


def cache_names(spark, data_dir):
    return landing.cache_names(_read(spark, data_dir, "name_caches"))


def landing_counters(spark, data_dir):
    return landing.landing_counters(_files(spark, data_dir))


def reject_documents(spark, data_dir, out_path: str | None = None):
    """Write rejected copies with their reason to a quarantine table and return it."""
    path = out_path or scratch_path(spark, "quarantine")
    rejected = landing.reject_documents(_files(spark, data_dir))
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def raw_documents(spark, data_dir):
    return landing.raw_documents(_files(spark, data_dir))


def duplicate_deliveries(spark, data_dir):
    return landing.duplicate_deliveries(_files(spark, data_dir))


def late_copies(spark, data_dir):
    return landing.late_copies(_files(spark, data_dir))


def landing_summary(spark, data_dir):
    return landing.landing_summary(_files(spark, data_dir), _read(spark, data_dir, "name_caches"))


def unknown_sections(spark, data_dir):
    return landing.unknown_sections(_files(spark, data_dir))


def dropped_counter_entries(spark, data_dir):
    return landing.dropped_counter_entries(_files(spark, data_dir))


def compact_landings(spark, data_dir, out_path: str | None = None):
    """Write one current document per player and return the written table."""
    path = out_path or scratch_path(spark, "compacted")
    landing.compact_landings(_files(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def daily_active_players(spark, data_dir):
    return activity.daily_active_players(_files(spark, data_dir), _read(spark, data_dir, "player_registry"))


def approx_daily_active_players(spark, data_dir):
    return activity.approx_daily_active_players(_files(spark, data_dir))


def weekly_retention(spark, data_dir):
    return activity.weekly_retention(_files(spark, data_dir), _read(spark, data_dir, "player_registry"))


def counter_deltas(spark, data_dir):
    return activity.counter_deltas(_files(spark, data_dir))


def monthly_leaderboards(spark, data_dir, n=100):
    """Per month, the players who mined, killed and crafted most, with their latest names."""
    files = _files(spark, data_dir)
    entries = F.filter("entries", lambda e: e["section"].isin(*activity.BOARD_SECTIONS)).alias("entries")
    accepted = landing.parsed_copies(files, entries).where(F.col("reason").isNull())
    players = sync_mod.apply_sightings(_read(spark, data_dir, "player_registry"), accepted,
                                       _read(spark, data_dir, "name_caches"))
    return activity.monthly_leaderboards(activity.counter_deltas(files, accepted), players, n)


def playtime_history(spark, data_dir):
    return activity.playtime_history(_files(spark, data_dir))


def name_changes(spark, data_dir):
    return activity.name_changes(_files(spark, data_dir), _read(spark, data_dir, "name_caches"),
                                 _read(spark, data_dir, "player_registry"))


def counter_history(spark, data_dir, out_path: str | None = None):
    """Write every value the store ever held with its period, and return the written table.

    ``statledger.operators.history.counters_as_of`` reads the counters of any past landing from it.
    """
    path = out_path or scratch_path(spark, "counter-history")
    accepted = landing.accepted_copies(_files(spark, data_dir)).select("snapshot_ts", "uuid", "entries")
    found = history.counter_history(_counters(spark, data_dir), accepted)
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def vanished_sections_history(spark, data_dir):
    """Each time a player's section stopped being supported by their files, over all landings."""
    support = history.section_support(sync_mod.judge_files(_files(spark, data_dir)).where("reason IS NULL"))
    return history.vanished_sections(_counters(spark, data_dir), support)


def check_constraints(spark, data_dir):
    players, documents, counters = _state(spark, data_dir)
    return merge.check_constraints(landing.classify_copies(_files(spark, data_dir)),
                                   name_cache_entries(_read(spark, data_dir, "name_caches")),
                                   players, documents, counters)


def raw_counter_mismatch(spark, data_dir):
    _, documents, counters = _state(spark, data_dir)
    return merge.raw_counter_mismatch(documents, counters)


# --------------------------------------------------------------------------
# One landing against the store (by default the earliest landing)


def _landing(spark, data_dir, landing_ts):
    ts = ts_literal(landing_ts) if landing_ts is not None else activity.first_landing(_files(spark, data_dir))
    files = _files(spark, data_dir).where(F.col("snapshot_ts") == ts)
    return ts, files


def upsert_players(spark, data_dir, landing_ts=None):
    ts, files = _landing(spark, data_dir, landing_ts)
    accepted = landing.accepted_copies(files).select("uuid")
    caches = _read(spark, data_dir, "name_caches").where(F.col("snapshot_ts") == ts)
    seen = accepted.join(landing.cache_names(caches).select("uuid", "name"), "uuid", "left")
    return merge.upsert_players(_read(spark, data_dir, "player_registry"), seen, ts)


def upsert_raw(spark, data_dir, landing_ts=None):
    ts, files = _landing(spark, data_dir, landing_ts)
    batch = landing.parsed_copies(files, landing.stored_text()).where(F.col("reason").isNull())
    return merge.upsert_raw(_read(spark, data_dir, "stored_documents"), batch, ts)


def _new_counters(files):
    copies = landing.parsed_copies(files, "entries")
    return landing.counters_of(copies.where(F.col("reason").isNull())).drop("snapshot_ts")


def replace_sections(spark, data_dir, landing_ts=None):
    ts, files = _landing(spark, data_dir, landing_ts)
    return merge.replace_sections(_counters(spark, data_dir), _new_counters(files), ts)


def vanished_counter_keys(spark, data_dir, landing_ts=None):
    _, files = _landing(spark, data_dir, landing_ts)
    return merge.vanished_counter_keys(_counters(spark, data_dir), _new_counters(files))


def counter_regressions(spark, data_dir, landing_ts=None):
    _, files = _landing(spark, data_dir, landing_ts)
    return merge.counter_regressions(_counters(spark, data_dir), _new_counters(files))


def stale_sections(spark, data_dir, landing_ts=None):
    _, files = _landing(spark, data_dir, landing_ts)
    states = landing.section_states(landing.accepted_copies(files))
    return merge.stale_sections(_counters(spark, data_dir), states)


# --------------------------------------------------------------------------
# Jobs that write the state


def _stored_base(spark, data_dir) -> store_mod.State:
    return store_mod.State(*_state(spark, data_dir))


def sync_snapshot(spark, data_dir, landing_ts=None, store_root: str | None = None):
    """Batch sync of one landing (default: the earliest) into the store; the run report."""
    root = store_root or scratch_path(spark, "store")
    run_ts = landing_ts or _first_landing_value(spark, data_dir)
    return sync_mod.sync_snapshot(spark, _files(spark, data_dir), _read(spark, data_dir, "name_caches"), root,
                                  run_ts, base=_stored_base(spark, data_dir))


def sync_all_landings(spark, data_dir, store_root: str | None = None):
    """Replay every landing in run order into the store; the final counters."""
    root = store_root or scratch_path(spark, "store")
    state = sync_mod.sync_landings(spark, _files(spark, data_dir), _read(spark, data_dir, "name_caches"), root,
                                   base=_stored_base(spark, data_dir))
    return state.counters


def incremental_sync(spark, stat_files: DataFrame, name_caches: DataFrame, store_root: str, base: store_mod.State | None = None):
    """Take in the copies that a store in use lacks, rewriting only their players' buckets; every counter that changed."""
    return sync_mod.sync_changes(spark, stat_files, name_caches, store_root, base)


def sync_and_report(spark, data_dir, store_root: str | None = None, section_views: dict[str, str] | None = None):
    """Sync everything that has landed, register the views over the new state and return its player overview.

    The report is read from the written store alone, as of the latest landing.  ``section_views``
    names the counter view of a section, where the default does not suit.
    """
    root = store_root or scratch_path(spark, "store")
    files = _files(spark, data_dir)
    state = sync_mod.sync_landings(spark, files, _read(spark, data_dir, "name_caches"), root,
                                   base=_stored_base(spark, data_dir))
    latest = files.agg(F.max("snapshot_ts")).first()[0]
    as_of = report_time(latest)
    views.create_views(spark, state.players, state.counters, as_of, section_views)
    return reports.player_overview(state.players, state.counters, as_of)


def sync_world_folder(spark, world_dir: str, name_cache: str | None = None, store_root: str | None = None, run_ts=None):
    """Sync a game world's folder into a store; its counters with their players' names.

    ``name_cache`` is by default ``usercache.json`` next to the world folder; without a usable one
    names stay NULL.  A missing ``stats`` folder is an error.
    """
    root = store_root or scratch_path(spark, "store")
    cache = name_cache or f"{world_dir.rstrip('/').rpartition('/')[0]}/usercache.json"
    prepare(spark)
    sync_mod.sync_world(spark, world_dir, cache, root, run_ts or _now())
    state = store_mod.read_state(spark, root)
    return (state.counters.join(state.players.select("uuid", "name"), "uuid", "left")
            .select("uuid", "name", "section", "stat_key", "stat_value"))


def erase_players(spark, data_dir, requests: DataFrame, out_dir: str | None = None):
    """Write all tables of a data folder without the players in ``requests`` (uuid); rows kept, changed and deleted.

    The written folder replaces the old one in every job.  A store is cleaned by ``plans.erasure.erase_from_store``.
    """
    tables = {name: _read(spark, data_dir, name) for name in TABLE_SCHEMAS}
    return erasure.erase_players(spark, tables, requests, out_dir or scratch_path(spark, "erased"))


def _live_state(spark, data_dir, store_root: str | None):
    """The newest committed state of a store, or the data folder's tables before the first commit."""
    live = store_mod.read_state(spark, store_root) if store_root else None
    return live.tables() if live is not None and live.version else _state(spark, data_dir)


def cascade_delete(spark, data_dir, as_of=None, store_root: str | None = None):
    """Delete Dormant players with their documents and counters; rows kept and deleted per table."""
    players, documents, counters = _live_state(spark, data_dir, store_root)
    summary = reports.player_summary(players, report_time(as_of))
    doomed = summary.where(F.col("activity_status") == "Dormant").select("uuid")
    kept = merge.cascade_delete(players, documents, counters, doomed)
    root = store_root or scratch_path(spark, "store")
    run_ts = as_of or _now()
    published = store_mod.publish(spark, root, store_mod.State(*kept), run_ts, sync_mod.settled(spark, root))
    return _kept_report(spark, (players, documents, counters),
                        (published.players, published.documents, published.counters))


def _kept_report(spark, before, after):
    names = ("player_registry", "stored_documents", "stored_counters")
    parts = []
    for name, b, a in zip(names, before, after):
        total = b.select(F.count(F.lit(1))).scalar()
        kept = a.select(F.count(F.lit(1))).scalar()
        parts.append(spark.range(1).select(F.lit(name).alias("table_name"), kept.alias("rows_kept"),
                                           (total - kept).alias("rows_deleted")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_rekey(spark, data_dir, mapping: DataFrame, as_of=None, store_root: str | None = None):
    """Move players to new ids in all three tables at once; per mapped player, rows moved."""
    players, documents, counters = _live_state(spark, data_dir, store_root)
    clashes = merge.rekey_collisions((players, documents, counters), mapping).limit(5).collect()
    if clashes:
        raise ValueError(f"new ids collide with existing players: {[r.asDict() for r in clashes]}")
    rekeyed = merge.cascade_rekey(players, documents, counters, mapping)
    root = store_root or scratch_path(spark, "store")
    run_ts = as_of or _now()
    store_mod.publish(spark, root, store_mod.State(*rekeyed), run_ts, sync_mod.settled(spark, root))
    return merge.rekey_report(documents, counters, mapping)


def evolve_schema(spark, old_table: DataFrame, table_name: str = "player_registry", run_ts=None):
    """Bring an older table up to the current schema of ``table_name``."""
    ts = ts_literal(run_ts) if run_ts is not None else F.current_timestamp().cast("timestamp_ntz")
    return merge.evolve_schema(old_table, merge.STATE_SCHEMAS[table_name], ts)


def export_state_jdbc(spark, data_dir, url: str, properties: dict | None = None,
                      table_names: dict | None = None, mode: str = "append"):
    """Deliver players, raw documents and the nine section counter tables over JDBC, players first."""
    from statledger.plans.export import export_jdbc
    players, documents, counters = _state(spark, data_dir)
    return export_jdbc(store_mod.State(players, documents, counters), url, properties or {}, table_names, mode)


# --------------------------------------------------------------------------
# Streams over a landing folder (``data_dir`` receives stat_files*.parquet and
# name_caches*.parquet files); sinks and checkpoints live under ``stream_root``.


def _streams(spark, stream_root):
    from statledger.streaming.landings import LandingStreams
    return LandingStreams(stream_root or scratch_path(spark, "streams"))


def stream_reject_documents(spark, data_dir, stream_root: str | None = None):
    from statledger.streaming import reports as streamed
    return streamed.stream_reject_documents(spark, data_dir, _streams(spark, stream_root))


def stream_daily_active(spark, data_dir, stream_root: str | None = None):
    from statledger.streaming import reports as streamed
    return streamed.stream_daily_active(spark, data_dir, _streams(spark, stream_root),
                                        _read(spark, data_dir, "player_registry"))


def stream_landing_summary(spark, data_dir, stream_root: str | None = None):
    from statledger.streaming import reports as streamed
    return streamed.stream_landing_summary(spark, data_dir, _streams(spark, stream_root))


def sync_stream(spark, data_dir, stream_root: str | None = None, store_root: str | None = None):
    """Keep the store current from the streamed landings; the resulting player registry."""
    from statledger.streaming import reports as streamed
    root = store_root or scratch_path(spark, "store")
    state = streamed.sync_stream(spark, data_dir, _streams(spark, stream_root), _stored_base(spark, data_dir), root)
    return state.players


def stream_sync_report(spark, data_dir, stream_root: str | None = None):
    """Per run of the streaming sync, the landings and files it took in and the size of the store after it."""
    from statledger.streaming import monitor
    return monitor.stream_sync_report(spark, data_dir, _streams(spark, stream_root), _stored_base(spark, data_dir))
