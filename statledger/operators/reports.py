"""Reports over the stored state: activity, key counts, totals, leaderboards.

Inputs are the player registry (``players``: uuid, name, first_seen, last_seen)
and the long counter table (``counters``: uuid, section, stat_key, stat_value,
updated_at).  Every report aggregates the counters *before* joining them to the
registry, so no report ever joins one player's section rows to another section's
rows.  ``as_of`` is a timestamp_ntz column (a literal or a scalar subquery).

Conventions shared by all reports:

* sums are exact decimals (``decimal(30,0)``), NULL values ignored;
* a player has one row per section and key, so counting rows counts keys (or players);
* name lookups ignore case (Unicode lower-case mapping); ids and keys do not;
* "whole days/hours" are elapsed time truncated toward zero;
* ties are broken by ``uuid`` and then ``stat_key`` so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statledger.functions.arith import round_half_up_ratio, whole_days, whole_hours
from statledger.model import (
    ACTIVE_DAYS,
    DIAMOND_ORE_KEY,
    INACTIVE_DAYS,
    PLAY_TIME_KEY,
    RECENT_DAYS,
    TICKS_PER_HOUR,
)
from statledger.operators.ranking import with_global_rank

ACTIVITY_STATUSES = ("Active", "Recent", "Inactive", "Dormant")

# Output column -> section, for the per-player key counts (custom is not counted).
KEY_COUNT_COLUMNS = (
    ("items_used", "used"),
    ("blocks_mined", "mined"),
    ("items_broken", "broken"),
    ("mobs_killed", "killed"),
    ("items_crafted", "crafted"),
    ("items_dropped", "dropped"),
    ("killed_by_count", "killed_by"),
    ("items_picked_up", "picked_up"),
)

# Output column -> section, for the profile's six totals and three key counts.
PROFILE_TOTALS = (
    ("total_blocks_mined", "mined"),
    ("total_mobs_killed", "killed"),
    ("total_items_crafted", "crafted"),
    ("total_items_used", "used"),
    ("total_items_dropped", "dropped"),
    ("total_items_picked_up", "picked_up"),
)
PROFILE_KEY_COUNTS = (
    ("unique_blocks_mined", "mined"),
    ("unique_mobs_killed", "killed"),
    ("unique_items_crafted", "crafted"),
)


def _days(n: int) -> Column:
    return F.expr(f"INTERVAL {n} DAYS")


def _total(value: Column) -> Column:
    return F.sum(value).cast("decimal(30,0)")


def name_matches(name: Column, names: Iterable[str]) -> Column:
    """Case-insensitive name lookup (Unicode lower-case mapping)."""
    wanted = sorted({n.lower() for n in names})
    return F.lower(name).isin(wanted)


# --------------------------------------------------------------------------
# Activity


def player_summary(players: DataFrame, as_of: Column) -> DataFrame:
    """Every player with days active, days since last seen and an activity bucket."""
    last = F.col("last_seen")
    status = (F.when(last >= as_of - _days(ACTIVE_DAYS), "Active")
              .when(last >= as_of - _days(RECENT_DAYS), "Recent")
              .when(last >= as_of - _days(INACTIVE_DAYS), "Inactive")
              .otherwise("Dormant"))
    return players.select(
        "uuid", "name", "first_seen", "last_seen",
        whole_days(F.col("first_seen"), last).alias("days_active"),
        whole_days(last, as_of).alias("days_since_active"),
        status.alias("activity_status"))


def active_players(players: DataFrame, as_of: Column) -> DataFrame:
    """Players whose bucket is Active: seen within the last 7 days."""
    return player_summary(players, as_of).where(F.col("activity_status") == "Active")


def lapsed_players(players: DataFrame, as_of: Column, days: int = 60) -> DataFrame:
    """Players not seen for more than ``days`` whole days, most recently seen first."""
    return (player_summary(players, as_of)
            .where(F.col("days_since_active") > days)
            .orderBy(F.desc("last_seen"), "uuid"))


def activity_status_counts(players: DataFrame, as_of: Column) -> DataFrame:
    """How many players fall into each activity bucket (all four buckets listed)."""
    counts = player_summary(players, as_of).groupBy("activity_status").agg(F.count(F.lit(1)).alias("players"))
    buckets = players.sparkSession.createDataFrame([(s,) for s in ACTIVITY_STATUSES], "activity_status string")
    return (F.broadcast(buckets).join(counts, "activity_status", "left")
            .select("activity_status", F.coalesce("players", F.lit(0)).cast("bigint").alias("players")))


def most_active(players: DataFrame, as_of: Column, days: int = RECENT_DAYS) -> DataFrame:
    """Players seen in the last ``days`` days (inclusive), most recent first."""
    last = F.col("last_seen")
    return (players.where(last >= as_of - _days(days))
            .select("uuid", "name", "last_seen",
                    whole_hours(last, as_of).alias("hours_since_active"),
                    whole_days(F.col("first_seen"), last).alias("days_active"))
            .orderBy(F.desc("last_seen"), "uuid"))


def new_players(players: DataFrame, as_of: Column, days: int = RECENT_DAYS) -> DataFrame:
    """Players first seen in the last ``days`` days, newest first, Active or Inactive.

    Here Inactive means not seen within 7 days, unlike the summary's buckets.
    """
    first = F.col("first_seen")
    status = F.when(F.col("last_seen") >= as_of - _days(ACTIVE_DAYS), "Active").otherwise("Inactive")
    return (players.where(first >= as_of - _days(days))
            .select("uuid", "name", "first_seen",
                    whole_days(first, as_of).alias("days_since_joined"),
                    "last_seen", status.alias("status"))
            .orderBy(F.desc("first_seen"), "uuid"))


def active_new_players(players: DataFrame, as_of: Column) -> DataFrame:
    """New players who were also seen in the last 7 days."""
    return new_players(players, as_of).where(F.col("status") == "Active")


def joins_per_day(players: DataFrame) -> DataFrame:
    """New players per calendar day of first_seen, with the running total."""
    daily = (players.where(F.col("first_seen").isNotNull())
             .groupBy(F.to_date("first_seen").alias("join_date"))
             .agg(F.count(F.lit(1)).alias("joined")))
    # One row per calendar day: small enough for a single ordered window.
    running = F.sum("joined").over(Window.orderBy("join_date").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("join_date", "joined", running.cast("bigint").alias("cumulative"))


def namesakes(players: DataFrame) -> DataFrame:
    """Names (compared ignoring case) that two or more players share."""
    return (players.where(F.col("name").isNotNull())
            .groupBy(F.lower("name").alias("name_key"))
            .agg(F.count_distinct("uuid").alias("players"), F.count_distinct("name").alias("spellings"))
            .where(F.col("players") >= 2))


# --------------------------------------------------------------------------
# Per-player section aggregates


def player_section_totals(counters: DataFrame) -> DataFrame:
    """One row per (uuid, section): total, number of keys and last update."""
    return (counters.groupBy("uuid", "section")
            .agg(_total("stat_value").alias("total"),
                 F.count(F.lit(1)).alias("key_count"),
                 F.max("updated_at").alias("last_updated")))


def section_totals(players: DataFrame, counters: DataFrame) -> DataFrame:
    """Long per-player, per-section totals with the player's name."""
    totals = player_section_totals(counters)
    return (totals.join(players.select("uuid", "name"), "uuid", "left")
            .select("uuid", "section", "name", "total", "key_count", "last_updated"))


def _wide_section_stats(counters: DataFrame, sums: Iterable[tuple[str, str]],
                        key_counts: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per uuid with chosen per-section sums and key counts."""
    sums, key_counts = list(sums), list(key_counts)
    section = F.col("section")
    aggs = ([_total(F.when(section == s, F.col("stat_value"))).alias(c) for c, s in sums]
            + [F.count_if(section == s).alias(c) for c, s in key_counts])
    return counters.where(section.isin(sorted({s for _, s in sums + key_counts}))).groupBy("uuid").agg(*aggs)


def player_stats_count(players: DataFrame, counters: DataFrame) -> DataFrame:
    """Per player, how many different keys they have in each of eight sections."""
    wide = _wide_section_stats(counters, (), KEY_COUNT_COLUMNS)
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c, _ in KEY_COUNT_COLUMNS]
    return players.join(wide, "uuid", "left").select("uuid", "name", *cols)


def stats_count_by_mined(players: DataFrame, counters: DataFrame) -> DataFrame:
    """Per-player key counts, most different blocks mined first."""
    return player_stats_count(players, counters).orderBy(F.desc("blocks_mined"), "uuid")


def _section_player_totals(players: DataFrame, counters: DataFrame, section: str,
                           total_col: str, unique_col: str) -> DataFrame:
    per_player = (counters.where(F.col("section") == section)
                  .groupBy("uuid")
                  .agg(_total("stat_value").alias(total_col), F.count(F.lit(1)).alias(unique_col)))
    return (players.join(per_player, "uuid", "left")
            .select("uuid", "name",
                    F.coalesce(F.col(total_col), F.lit(0).cast("decimal(30,0)")).alias(total_col),
                    F.coalesce(F.col(unique_col), F.lit(0)).cast("bigint").alias(unique_col)))


def player_mining_totals(players: DataFrame, counters: DataFrame) -> DataFrame:
    """Per player, total and number of distinct keys of blocks mined (0 when none)."""
    return _section_player_totals(players, counters, "mined", "total_blocks_mined", "unique_blocks_mined")


def player_kill_totals(players: DataFrame, counters: DataFrame) -> DataFrame:
    """Per player, total and number of distinct keys of mobs killed (0 when none)."""
    return _section_player_totals(players, counters, "killed", "total_mobs_killed", "unique_mobs_killed")


def player_comprehensive(players: DataFrame, counters: DataFrame, join_fanout: bool = False) -> DataFrame:
    """One profile row per player: six section totals and three distinct key counts.

    With ``join_fanout`` each total is what summing after a six-way join of the
    one-to-many section tables gives: the true total times, for each of the other
    five sections, the player's row count there (at least 1).
    """
    row_counts = [(f"_rows_{s}", s) for _, s in PROFILE_TOTALS] if join_fanout else []
    wide = _wide_section_stats(counters, PROFILE_TOTALS, [*PROFILE_KEY_COUNTS, *row_counts])
    joined = players.join(wide, "uuid", "left")
    zero = F.lit(0).cast("decimal(30,0)")
    true_totals = {c: F.coalesce(F.col(c), zero) for c, _ in PROFILE_TOTALS}
    if join_fanout:
        factors = {s: F.greatest(F.coalesce(F.col(f"_rows_{s}"), F.lit(0)), F.lit(1)).cast("decimal(38,0)")
                   for _, s in PROFILE_TOTALS}
        totals = []
        for c, s in PROFILE_TOTALS:
            value = true_totals[c].cast("decimal(38,0)")
            for _, other in PROFILE_TOTALS:
                if other != s:
                    value = (value * factors[other]).cast("decimal(38,0)")
            totals.append(value.alias(c))
    else:
        totals = [true_totals[c].alias(c) for c, _ in PROFILE_TOTALS]
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c, _ in PROFILE_KEY_COUNTS]
    return joined.select("uuid", "name", "first_seen", "last_seen", *totals, *counts)


def player_overview(players: DataFrame, counters: DataFrame, as_of: Column) -> DataFrame:
    """One row per player: activity, blocks mined, mobs killed, items crafted and hours played."""
    activity = player_summary(players, as_of).select("uuid", "days_active", "activity_status")
    return (player_comprehensive(players, counters).join(activity, "uuid").join(_hours_played(counters), "uuid", "left")
            .select("uuid", "name", "first_seen", "last_seen", "days_active", "activity_status",
                    "total_blocks_mined", "total_mobs_killed", "total_items_crafted", "hours_played"))


def player_profile(players: DataFrame, counters: DataFrame, names: Iterable[str],
                   join_fanout: bool = False) -> DataFrame:
    """Profile rows of the players whose name matches one of ``names`` ignoring case."""
    chosen = players.where(name_matches(F.col("name"), names))
    return player_comprehensive(chosen, counters.join(chosen.select("uuid"), "uuid", "left_semi"), join_fanout)


def kill_death_ratio(players: DataFrame, counters: DataFrame) -> DataFrame:
    """Per player, mobs killed against deaths suffered, ratio half up to 4 decimals."""
    wide = _wide_section_stats(counters, (("kills", "killed"), ("deaths", "killed_by")), ())
    zero = F.lit(0).cast("decimal(30,0)")
    kills = F.coalesce(F.col("kills"), zero)
    deaths = F.coalesce(F.col("deaths"), zero)
    return (players.join(wide, "uuid", "left")
            .select("uuid", "name", kills.alias("kills"), deaths.alias("deaths"),
                    round_half_up_ratio(kills, deaths, 4, 38).alias("ratio")))


def favorite_block(players: DataFrame, counters: DataFrame) -> DataFrame:
    """Each miner's most mined block and its share of everything they mined."""
    mined = counters.where((F.col("section") == "mined") & F.col("stat_value").isNotNull())
    best = (mined.groupBy("uuid")
            .agg(F.min_by(F.struct("stat_key", "stat_value"),
                          F.struct((-F.col("stat_value")).alias("v"), F.col("stat_key").alias("k"))).alias("top"),
                 _total("stat_value").alias("total")))
    return (best.join(players.select("uuid", "name"), "uuid", "left")
            .select("uuid", "name", F.col("top.stat_key").alias("stat_key"),
                    F.col("top.stat_value").alias("stat_value"),
                    round_half_up_ratio(F.col("top.stat_value"), F.col("total"), 4, 5).alias("share")))


# --------------------------------------------------------------------------
# Leaderboards


def _section_leaderboard(players: DataFrame, counters: DataFrame, section: str, total_col: str,
                         unique_col: str, n: int | None) -> DataFrame:
    per_player = (counters.where(F.col("section") == section)
                  .groupBy("uuid")
                  .agg(_total("stat_value").alias(total_col), F.count(F.lit(1)).alias(unique_col)))
    board = (per_player.join(players.select("uuid", "name", "last_seen"), "uuid")
             .orderBy(F.desc_nulls_last(total_col), "uuid"))
    if n is not None:
        board = board.limit(n)
    return board.select("name", total_col, unique_col, "last_seen")


def top_miners(players: DataFrame, counters: DataFrame, n: int | None = 100) -> DataFrame:
    """The ``n`` players with the most blocks mined (players without mined rows never appear)."""
    return _section_leaderboard(players, counters, "mined", "total_blocks_mined", "unique_blocks", n)


def top_warriors(players: DataFrame, counters: DataFrame, n: int | None = 100) -> DataFrame:
    """The ``n`` players with the most mobs killed."""
    return _section_leaderboard(players, counters, "killed", "total_mobs_killed", "unique_mobs", n)


def top_crafters(players: DataFrame, counters: DataFrame, n: int | None = 100) -> DataFrame:
    """The ``n`` players with the most items crafted."""
    return _section_leaderboard(players, counters, "crafted", "total_items_crafted", "unique_items", n)


def top_10_miners(players: DataFrame, counters: DataFrame) -> DataFrame:
    """The head of the miners leaderboard."""
    return top_miners(players, counters, 10)


def section_leaderboards(players: DataFrame, counters: DataFrame, n: int = 100) -> DataFrame:
    """The top ``n`` players of every section by total, with their rank.

    The per-section top-n is computed with a window limit, which Spark applies
    before the shuffle as well as after it, so a large section never gathers all
    its players in one task.
    """
    per_player = (counters.groupBy("section", "uuid")
                  .agg(_total("stat_value").alias("total"), F.count(F.lit(1)).alias("unique_keys")))
    named = per_player.join(players.select("uuid", "name"), "uuid")
    order = Window.partitionBy("section").orderBy(F.desc_nulls_last("total"), "uuid")
    return (named.withColumn("board_rank", F.row_number().over(order))
            .where(F.col("board_rank") <= n)
            .select("section", F.col("board_rank").cast("int").alias("board_rank"), "uuid", "name",
                    "total", "unique_keys"))


def mining_ranks(players: DataFrame, counters: DataFrame) -> DataFrame:
    """Every miner's rank by total mined: equal totals share a rank, NULL totals rank last."""
    per_player = (counters.where(F.col("section") == "mined")
                  .groupBy("uuid")
                  .agg(_total("stat_value").alias("total_blocks_mined")))
    ranked = with_global_rank(per_player, "board_rank", ["total_blocks_mined"], [F.desc_nulls_last("total_blocks_mined")])
    miners = per_player.select(F.count(F.lit(1))).scalar()
    return (ranked.join(players.select("uuid", "name"), "uuid", "left")
            .select("uuid", "name", "total_blocks_mined", "board_rank", miners.alias("miners")))


# --------------------------------------------------------------------------
# Single-key and per-row reports


def diamond_miners(players: DataFrame, counters: DataFrame, key: str = DIAMOND_ORE_KEY) -> DataFrame:
    """Every mined-diamond-ore counter with its player's name and last seen time."""
    rows = counters.where((F.col("section") == "mined") & (F.col("stat_key") == key))
    return (rows.join(players.select("uuid", "name", "last_seen"), "uuid")
            .orderBy(F.desc_nulls_last("stat_value"), "uuid")
            .select("name", F.col("stat_value").alias("diamonds_mined"), "last_seen"))


def player_deaths(players: DataFrame, counters: DataFrame) -> DataFrame:
    """Every recorded cause of death per player, with its count."""
    rows = counters.where(F.col("section") == "killed_by")
    return (rows.join(players.select("uuid", "name", "last_seen"), "uuid")
            .orderBy(F.lower("name").asc_nulls_first(), F.desc_nulls_last("stat_value"), "uuid", "stat_key")
            .select("name", F.col("stat_key").alias("cause_of_death"),
                    F.col("stat_value").alias("death_count"), "last_seen"))


def deaths_for_player(players: DataFrame, counters: DataFrame, name: str) -> DataFrame:
    """All causes of death of the players with a given name (ignoring case)."""
    chosen = players.where(name_matches(F.col("name"), [name]))
    rows = counters.where(F.col("section") == "killed_by")
    return (rows.join(chosen.select("uuid", "name", "last_seen"), "uuid")
            .orderBy(F.desc_nulls_last("stat_value"), "stat_key", "uuid")
            .select("name", F.col("stat_key").alias("cause_of_death"),
                    F.col("stat_value").alias("death_count"), "last_seen"))


def player_section_detail(players: DataFrame, counters: DataFrame, name: str, section: str = "mined") -> DataFrame:
    """All counters of one section of the players with a given name, largest first."""
    chosen = players.where(name_matches(F.col("name"), [name])).select("uuid", "name")
    rows = counters.where(F.col("section") == section)
    return (rows.join(chosen, "uuid")
            .orderBy(F.desc_nulls_last("stat_value"), "uuid", "stat_key")
            .select("name", "stat_key", "stat_value"))


def _hours_played(counters: DataFrame) -> DataFrame:
    rows = counters.where((F.col("section") == "custom") & (F.col("stat_key") == PLAY_TIME_KEY))
    hours = round_half_up_ratio(F.col("stat_value"), F.lit(TICKS_PER_HOUR), 4, 20)
    return rows.select("uuid", hours.alias("hours_played"))


def playtime_hours(players: DataFrame, counters: DataFrame) -> DataFrame:
    """Hours played per player from the play-time counter, longest first."""
    return (_hours_played(counters).join(players.select("uuid", "name"), "uuid")
            .orderBy(F.desc_nulls_last("hours_played"), "uuid")
            .select("name", "hours_played"))


# --------------------------------------------------------------------------
# Key popularity


def key_popularity(counters: DataFrame) -> DataFrame:
    """Per (section, stat_key): players having it, total, mean of the values and record."""
    return (counters.groupBy("section", "stat_key")
            .agg(F.count(F.lit(1)).alias("players"),
                 _total("stat_value").alias("total"),
                 F.count("stat_value").alias("_values"),
                 F.max("stat_value").alias("highest"))
            .select("section", "stat_key", "players", "total",
                    round_half_up_ratio(F.col("total"), F.col("_values"), 4, 24).alias("avg_per_player"),
                    "highest"))


def _popular_keys(counters: DataFrame, section: str, players_col: str, total_col: str) -> DataFrame:
    return (key_popularity(counters.where(F.col("section") == section))
            .orderBy(F.desc_nulls_last("total"), "stat_key")
            .select("stat_key", F.col("players").alias(players_col), F.col("total").alias(total_col),
                    "avg_per_player", F.col("highest").alias("highest_by_one_player")))


def popular_items_mined(counters: DataFrame) -> DataFrame:
    """Popularity of each mined block key, largest total first."""
    return _popular_keys(counters, "mined", "players_mined", "total_mined")


def popular_mobs_killed(counters: DataFrame) -> DataFrame:
    """Popularity of each killed mob key, largest total first."""
    return _popular_keys(counters, "killed", "players_killed", "total_killed")


def top_20_blocks(counters: DataFrame) -> DataFrame:
    """The twenty most mined blocks by total."""
    return popular_items_mined(counters).limit(20)


def top_10_mobs(counters: DataFrame) -> DataFrame:
    """The ten mobs killed most in total (kills, not causes of death)."""
    return popular_mobs_killed(counters).limit(10)


def most_killed_mob(counters: DataFrame) -> DataFrame:
    """The one mob key of section killed with the largest total (ties: smallest key)."""
    return (counters.where(F.col("section") == "killed")
            .groupBy("stat_key")
            .agg(_total("stat_value").alias("total_kills"))
            .orderBy(F.desc_nulls_last("total_kills"), "stat_key")
            .limit(1))


def deadliest_causes(counters: DataFrame) -> DataFrame:
    """Causes of death ranked by total deaths (the killed_by section)."""
    per_cause = (counters.where(F.col("section") == "killed_by")
                 .groupBy("stat_key")
                 .agg(F.count(F.lit(1)).alias("victims"), _total("stat_value").alias("total_deaths")))
    return with_global_rank(per_cause, "board_rank", ["total_deaths", "stat_key"],
                            [F.desc_nulls_last("total_deaths"), F.asc("stat_key")])


def section_overview(counters: DataFrame) -> DataFrame:
    """One summary row per section: players, keys, rows, total, NULL values, last update.

    Players and keys are counted in two narrow aggregates rather than by two
    distinct counts, which would expand every row.
    """
    keys = (counters.groupBy("section", "stat_key").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("section").agg(F.count(F.lit(1)).alias("key_count")))
    per_player = (counters.groupBy("section", "uuid")
                  .agg(F.count(F.lit(1)).alias("rows"), _total("stat_value").alias("total"),
                       F.count_if(F.col("stat_value").isNull()).alias("nulls"), F.max("updated_at").alias("updated")))
    return (per_player.groupBy("section")
            .agg(F.count(F.lit(1)).alias("players"), F.sum("rows").alias("row_count"), _total("total").alias("total"),
                 F.sum("nulls").alias("null_values"), F.max("updated").alias("last_updated"))
            .join(keys, "section")
            .select("section", "players", "key_count", "row_count", "total", "null_values", "last_updated"))


def approx_key_reach(counters: DataFrame) -> DataFrame:
    """Players per (section, stat_key).

    A player has one row per key, so counting rows is exact and cheaper than a sketch.
    """
    return (counters.groupBy("section", "stat_key")
            .agg(F.count("uuid").cast("double").alias("players_approx")))


def approx_playtime_quantiles(counters: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hours played per player."""
    rows = counters.where((F.col("section") == "custom") & (F.col("stat_key") == PLAY_TIME_KEY)
                          & F.col("stat_value").isNotNull())
    hours = round_half_up_ratio(F.col("stat_value"), F.lit(TICKS_PER_HOUR), 4, 20).alias("hours")
    q = F.array(*[F.lit(x) for x in quantiles])
    est = rows.select(hours).agg(F.percentile_approx("hours", q, accuracy).alias("est"))
    return (est.select(F.posexplode("est").alias("i", "hours_played"))
            .select(F.element_at(q, F.col("i") + 1).alias("quantile"),
                    F.col("hours_played").cast("decimal(20,4)").alias("hours_played")))
