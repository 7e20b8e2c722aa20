"""Reports on players chosen by name, on tiny tables (players are made up for the test)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from statledger.model import COUNTERS_SCHEMA, PLAYERS_SCHEMA
from statledger.operators import reports

T0 = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def state(spark):
    players = [("a", "Ann", T0, T0), ("b", "ANN", T0, T0), ("c", "Cy", T0, T0), ("d", None, T0, T0), ("e", "Anna", T0, T0)]
    counters = [("a", "mined", "stone", 5), ("a", "mined", "dirt", 2), ("a", "killed", "zombie", 3), ("a", "killed_by", "zombie", 1),
                ("a", "killed_by", "creeper", 4), ("b", "killed_by", "zombie", None), ("c", "mined", "stone", 9), ("d", "killed_by", "bee", 7),
                ("e", "killed_by", "bee", 8)]
    rows = [(u, s, k, None if v is None else Decimal(v), T0) for u, s, k, v in counters]
    return spark.createDataFrame(players, PLAYERS_SCHEMA), spark.createDataFrame(rows, COUNTERS_SCHEMA)


def _totals(df):
    return {r.uuid: (r.total_blocks_mined, r.total_mobs_killed, r.total_items_crafted) for r in df.collect()}


def test_profile_of_one_name(state):
    assert _totals(reports.player_profile(*state, ["ann"])) == {"a": (7, 3, 0), "b": (0, 0, 0)}
    assert _totals(reports.player_profile(*state, ["nobody"])) == {}


def test_players_side_by_side(state):
    assert _totals(reports.player_profile(*state, ["ANN", "cy"])) == {"a": (7, 3, 0), "b": (0, 0, 0), "c": (9, 0, 0)}


def test_profile_with_joined_rows_counted_again(state):
    # Two mined rows and one killed row: each total is multiplied by the other sections' rows.
    assert _totals(reports.player_profile(*state, ["Ann"], join_fanout=True))["a"][:2] == (7, 6)


def test_deaths_of_one_name(state):
    got = [(r.name, r.cause_of_death, r.death_count) for r in reports.deaths_for_player(*state, "aNN").collect()]
    assert got == [("Ann", "creeper", 4), ("Ann", "zombie", 1), ("ANN", "zombie", None)]
