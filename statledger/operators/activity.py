"""Activity over time, derived from the accepted stat files of the landings.

Counters are cumulative, so a player's activity shows as the files the game
rewrote (a new copy in a landing) and as the growth of counters between two
consecutive accepted files.  The first landing is a full copy of the stats
folder rather than the files rewritten by play, so daily activity leaves it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statledger.functions.arith import elapsed_micros, round_half_up_ratio
from statledger.model import COUNTER_TYPE, PLAY_TIME_KEY, TICKS_PER_HOUR
from statledger.operators.landing import accepted_copies, cache_names, counters_of, parsed_copies

#: The sections that have monthly leaderboards.
BOARD_SECTIONS = ("mined", "killed", "crafted")
_WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def first_landing(stat_files: DataFrame) -> Column:
    """The run time of the earliest landing, as a scalar subquery column."""
    return stat_files.select(F.min("snapshot_ts")).scalar()


def accepted_landings(stat_files: DataFrame) -> DataFrame:
    """One row per landing and player id with an accepted stat file: snapshot_ts, uuid."""
    return accepted_copies(stat_files).select("snapshot_ts", "uuid")


def daily_active_players(stat_files: DataFrame, players: DataFrame,
                         full_copy_ts: Column | None = None, accepted: DataFrame | None = None) -> DataFrame:
    """Daily active and daily new players.

    players: distinct ids with an accepted file in a landing of that date, the
    full-copy landing (default: the earliest) left out.  new_players: those not
    in the registry and with no accepted file (in any landing) on an earlier date.
    ``accepted`` (snapshot_ts, uuid) may be passed when the copies were already judged.
    """
    full_copy = first_landing(stat_files) if full_copy_ts is None else full_copy_ts
    if accepted is None:
        accepted = parsed_copies(stat_files).where(F.col("reason").isNull())
    landed = accepted.select("snapshot_ts", "uuid")
    seen = landed.withColumn("activity_date", F.to_date("snapshot_ts"))
    first_date = seen.groupBy("uuid").agg(F.min("activity_date").alias("first_date"))
    active = (seen.where(F.col("snapshot_ts") != full_copy)
              .select("activity_date", "uuid").distinct())
    unknown = first_date.join(players.select("uuid"), "uuid", "left_anti")
    flagged = active.join(unknown, "uuid", "left")
    return (flagged.groupBy("activity_date")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.count_if(F.col("first_date") == F.col("activity_date")).alias("new_players")))


def approx_daily_active_players(stat_files: DataFrame, full_copy_ts: Column | None = None,
                                log_size: int = 14) -> DataFrame:
    """Daily active players estimated by sketches that stay close on quiet days (no distinct shuffle)."""
    full_copy = first_landing(stat_files) if full_copy_ts is None else full_copy_ts
    seen = accepted_landings(stat_files).where(F.col("snapshot_ts") != full_copy)
    return (seen.groupBy(F.to_date("snapshot_ts").alias("activity_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("uuid", log_size)).cast("double").alias("players_approx")))


def weekly_retention(stat_files: DataFrame, players: DataFrame, epoch: Column | None = None) -> DataFrame:
    """Weekly cohort retention of players new to the registry.

    Week k starts at ``epoch`` (default: the earliest landing) plus 7k days; a
    player's cohort is the week of their first accepted file.  For every cohort
    and every week from it to the last week with a landing: the cohort size and
    how many of its players had an accepted file that week.
    """
    start = first_landing(stat_files) if epoch is None else epoch

    def week(ts: Column) -> Column:
        return F.floor(elapsed_micros(start, ts) / F.lit(_WEEK_MICROS)).cast("int")

    accepted = parsed_copies(stat_files).where(F.col("reason").isNull()).select("snapshot_ts", "uuid")
    new_ids = accepted.join(players.select("uuid"), "uuid", "left_anti")
    weeks = new_ids.select("uuid", week(F.col("snapshot_ts")).alias("week")).distinct()
    cohorts = weeks.groupBy("uuid").agg(F.min("week").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_week = stat_files.select(F.max(week(F.col("snapshot_ts")))).scalar()
    grid = sizes.select("cohort", "cohort_size",
                        F.explode(F.sequence(F.col("cohort"), last_week)).alias("week"))
    retained = (weeks.join(cohorts, "uuid")
                .groupBy("cohort", "week")
                .agg(F.count(F.lit(1)).alias("retained")))
    return (grid.join(retained, ["cohort", "week"], "left")
            .select(F.timestamp_add("DAY", F.col("cohort") * 7, start).alias("cohort_start"),
                    (F.col("week") - F.col("cohort")).cast("int").alias("week_offset"),
                    "cohort_size",
                    F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained")))


def counter_deltas(stat_files: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Counter growth between a player's consecutive accepted stat files.

    For every accepted file after a player's first and each of its counters: the
    previous accepted landing, the value there (NULL if absent) and the delta.
    Files stay whole until each has met its predecessor, so single counters are
    neither shuffled nor stored.
    ``accepted`` (snapshot_ts, uuid, entries) may be passed when the copies were already judged.
    """
    if accepted is None:
        accepted = accepted_copies(stat_files)
    # No section has a slash in its name, so the first one ends it.
    named = F.transform(F.filter("entries", lambda e: e["kind"] == "int"),
                        lambda e: F.struct(F.concat(e["section"], F.lit("/"), e["stat_key"]), e["value"].cast(COUNTER_TYPE)))
    prev = Window.partitionBy("uuid").orderBy("snapshot_ts")
    chain = (accepted.where("snapshot_ts IS NOT NULL")
             .select("snapshot_ts", "uuid", F.map_from_entries(named).alias("counters"))
             .withColumns({"prev_snapshot_ts": F.lag("snapshot_ts").over(prev), "before": F.lag("counters").over(prev)})
             .where("prev_snapshot_ts IS NOT NULL"))
    both = F.map_zip_with("counters", "before", lambda _, now, before: F.struct(now.alias("stat_value"), before.alias("prev_value")))
    return (chain.select("snapshot_ts", "uuid", "prev_snapshot_ts", F.explode(both).alias("name", "v"))
            .where("v.stat_value IS NOT NULL")
            .select("snapshot_ts", "uuid", F.substring_index("name", "/", 1).alias("section"),
                    F.expr("substr(name, instr(name, '/') + 1)").alias("stat_key"), "prev_snapshot_ts", "v.stat_value", "v.prev_value",
                    (F.col("v.stat_value").cast("decimal(21,0)") - F.col("v.prev_value")).cast("decimal(21,0)").alias("delta")))


def monthly_leaderboards(deltas: DataFrame, players: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` players whose counters grew most per calendar month, for mining, killing and crafting.

    ``deltas`` comes from ``counter_deltas``: growth belongs to the month of the later file, a key
    that the earlier file lacked grew from 0, and values that fell count 0.  Players without
    growth are left out and ties go to the smaller id.  ``players`` gives the names.
    """
    growth = F.greatest(F.coalesce("delta", F.col("stat_value").cast("decimal(21,0)")), F.lit(0).cast("decimal(21,0)"))
    gained = (deltas.where(F.col("section").isin(*BOARD_SECTIONS))
              .groupBy(F.trunc("snapshot_ts", "month").alias("month"), "section", "uuid")
              .agg(F.sum(growth).cast("decimal(30,0)").alias("gained"))
              .where("gained > 0"))
    board = Window.partitionBy("month", "section").orderBy(F.desc("gained"), "uuid")
    best = gained.withColumn("board_rank", F.row_number().over(board)).where(F.col("board_rank") <= n)
    return (best.join(players.select("uuid", "name"), "uuid", "left")
            .select("month", "section", "board_rank", "uuid", "name", "gained"))


def playtime_history(stat_files: DataFrame) -> DataFrame:
    """Hours played per player over time, one point per accepted file with a play-time counter."""
    rows = counters_of(accepted_copies(stat_files)).where(
        (F.col("section") == "custom") & (F.col("stat_key") == PLAY_TIME_KEY))
    return rows.select("snapshot_ts", "uuid",
                       round_half_up_ratio(F.col("stat_value"), F.lit(TICKS_PER_HOUR), 4, 20).alias("hours_played"))


def landing_names(stat_files: DataFrame, name_caches: DataFrame) -> DataFrame:
    """Per landing, the non-NULL cache name of each id with an accepted file there."""
    named = cache_names(name_caches).where(F.col("name").isNotNull())
    return accepted_landings(stat_files).join(named, ["snapshot_ts", "uuid"])


def name_changes(stat_files: DataFrame, name_caches: DataFrame, players: DataFrame) -> DataFrame:
    """Every change of a player's stored name as the landings are applied in order."""
    events = landing_names(stat_files, name_caches).select("uuid", "snapshot_ts", "name",
                                                           F.lit(1).alias("_from_landing"))
    stored = players.select("uuid", F.lit(None).cast("timestamp_ntz").alias("snapshot_ts"), "name",
                            F.lit(0).alias("_from_landing"))
    history = stored.unionByName(events)
    order = Window.partitionBy("uuid").orderBy("_from_landing", "snapshot_ts")
    return (history.withColumn("old_name", F.lag("name").over(order))
            .where((F.col("_from_landing") == 1)
                   & (F.col("old_name").isNull() | (F.col("old_name") != F.col("name"))))
            .select("uuid", "snapshot_ts", "old_name", F.col("name").alias("new_name")))
