"""Register the report views so any SQL client of the session can query them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statledger.operators import reports
from statledger.plans.store import register_section_views

# View name -> report, in the order the reports are documented.
REPORT_VIEWS = (
    ("v_player_summary", lambda p, c, t: reports.player_summary(p, t)),
    ("v_player_stats_count", lambda p, c, t: reports.player_stats_count(p, c)),
    ("v_player_mining_totals", lambda p, c, t: reports.player_mining_totals(p, c)),
    ("v_player_kill_totals", lambda p, c, t: reports.player_kill_totals(p, c)),
    ("v_top_miners", lambda p, c, t: reports.top_miners(p, c)),
    ("v_top_warriors", lambda p, c, t: reports.top_warriors(p, c)),
    ("v_top_crafters", lambda p, c, t: reports.top_crafters(p, c)),
    ("v_diamond_miners", lambda p, c, t: reports.diamond_miners(p, c)),
    ("v_most_active", lambda p, c, t: reports.most_active(p, t)),
    ("v_player_comprehensive", lambda p, c, t: reports.player_comprehensive(p, c)),
    ("v_popular_items_mined", lambda p, c, t: reports.popular_items_mined(c)),
    ("v_popular_mobs_killed", lambda p, c, t: reports.popular_mobs_killed(c)),
    ("v_player_deaths", lambda p, c, t: reports.player_deaths(p, c)),
    ("v_new_players", lambda p, c, t: reports.new_players(p, t)),
)


def create_views(spark: SparkSession, players: DataFrame, counters: DataFrame, as_of: Column,
                 section_views: dict[str, str] | None = None) -> None:
    """Register the fourteen report views and the nine per-section counter views."""
    players.createOrReplaceTempView("players")
    counters.createOrReplaceTempView("counters")
    register_section_views(counters, section_views)
    for name, build in REPORT_VIEWS:
        build(players, counters, as_of).createOrReplaceTempView(name)


def register_report_views(spark: SparkSession, players: DataFrame, counters: DataFrame, as_of: Column,
                          section_views: dict[str, str] | None = None) -> DataFrame:
    """Create all views; one row per report view with the number of rows it returns."""
    create_views(spark, players, counters, as_of, section_views)
    counts = []
    for name, _ in REPORT_VIEWS:
        n = spark.table(name).select(F.count(F.lit(1))).scalar()
        counts.append(spark.range(1).select(F.lit(name).alias("view_name"), n.alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
