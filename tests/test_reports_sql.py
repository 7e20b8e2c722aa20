"""Every report with reference SQL returns the same rows as DuckDB runs it."""

from __future__ import annotations

from datetime import datetime

import pytest

from compare import assert_same
from statledger.operators.reference_sql import reference_sql
from statledger.plans import jobs

SQL = reference_sql()
# Reports that depend on the time of the report; the statements name the same time.
TIMED = {"player_summary", "active_players", "lapsed_players", "activity_status_counts", "most_active",
         "new_players", "active_new_players"}
# Reports whose order is part of the result.
ORDERED = {"lapsed_players", "most_active", "new_players", "active_new_players", "stats_count_by_mined",
           "top_miners", "top_warriors", "top_crafters", "top_10_miners", "diamond_miners",
           "all_diamond_miners", "popular_items_mined", "popular_mobs_killed", "top_20_blocks",
           "top_10_mobs", "player_deaths", "playtime_hours"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = data_root / folder
    df = getattr(jobs, name)(spark, str(data_dir), **({"as_of": datetime(2026, 9, 1)} if name in TIMED else {}))
    assert_same(df, SQL[name], data_dir, ordered=name in ORDERED)
