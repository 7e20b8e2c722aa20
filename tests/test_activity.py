"""Activity over time, delivery reports and their streams on a hand-worked set of landings.

Ids, names and documents are made up for the test.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from statledger.model import COUNTERS_SCHEMA, NAME_CACHES_SCHEMA, PLAYERS_SCHEMA, STAT_FILES_SCHEMA
from statledger.operators import activity, landing, reports
from statledger.plans import jobs

D0 = datetime(2026, 9, 1)
D1 = D0 + timedelta(days=1)
D1_LATER = D1 + timedelta(hours=6)
D8 = D0 + timedelta(days=8)
COPIES = [
    (D0, "a", {"mined": {"stone": 10}, "custom": {"minecraft:play_time": 108000}}),
    (D0, "b", {"mined": {"stone": 1}}),
    (D1, "a", {"mined": {"stone": 15, "dirt": 2}}),
    (D1, "n", {"mined": {"stone": 3}}),
    (D1_LATER, "n", {"mined": {"stone": 3}}),
    (D8, "n", {"mined": {"stone": 1}}),
    (D8, "m", {}),
]
SUMMARY = {  # copies, ignored, superseded, accepted, rejected, players_named, late
    D0: (2, 0, 0, 2, 0, 1, 0), D1: (4, 1, 0, 2, 1, 2, 0), D1_LATER: (2, 0, 1, 1, 0, 0, 0), D8: (2, 0, 0, 2, 0, 0, 0)}


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, ts, ts, f"stats/{uuid}.json", json.dumps({"stats": {f"minecraft:{k}": v for k, v in doc.items()}}))
            for i, (ts, uuid, doc) in enumerate(COPIES)]
    rows += [(100, D1, D1, "stats/bad.json", "{"), (101, D1, D1, "stats/readme.txt", "x"),
             (-1, D1_LATER, D1_LATER, "stats/n.json", "{")]
    caches = [(1, D0, D0, "usercache.json", '[{"uuid":"a","name":"Ann"}]'),
              (2, D1, D1, "usercache.json", '[{"uuid":"a","name":"Anna"},{"uuid":"n","name":"Nia"}]')]
    players = [("a", "Ann", D0, D0), ("b", "Bo", D0, D0)]
    return (spark.createDataFrame(rows, STAT_FILES_SCHEMA).repartition(3), spark.createDataFrame(caches, NAME_CACHES_SCHEMA),
            spark.createDataFrame(players, PLAYERS_SCHEMA))


def _set(df):
    return {tuple(r) for r in df.collect()}


DAILY = {(date(2026, 9, 2), 2, 1), (date(2026, 9, 9), 2, 1)}


def test_daily_active_players(tables):
    files, _, players = tables
    assert _set(activity.daily_active_players(files, players)) == DAILY
    assert _set(activity.approx_daily_active_players(files)) == {(day, float(n)) for day, n, _ in DAILY}


def test_weekly_retention(tables):
    files, _, players = tables
    assert _set(activity.weekly_retention(files, players)) == {
        (D0, 0, 1, 1), (D0, 1, 1, 1), (D0 + timedelta(days=7), 0, 1, 1)}


def test_counter_deltas(tables):
    got = {(r.snapshot_ts, r.uuid, r.stat_key): (r.prev_snapshot_ts, r.prev_value, r.delta)
           for r in activity.counter_deltas(tables[0]).collect()}
    assert got == {(D1, "a", "stone"): (D0, 10, 5), (D1, "a", "dirt"): (D0, None, None),
                   (D1_LATER, "n", "stone"): (D1, 3, 0), (D8, "n", "stone"): (D1_LATER, 3, -2)}


def test_histories(tables):
    files, caches, players = tables
    assert _set(activity.playtime_history(files)) == {(D0, "a", Decimal("1.5"))}
    assert _set(activity.name_changes(files, caches, players)) == {("a", D1, "Ann", "Anna"), ("n", D1, None, "Nia")}


def test_landing_summary(tables):
    files, caches, _ = tables
    assert {r[0]: tuple(r)[1:8] for r in landing.landing_summary(files, caches).collect()} == SUMMARY


def test_compacted_documents_are_the_latest(tables):
    got = {r.uuid: (r.snapshot_ts, r.file_id, r.files) for r in landing.compact_landings(tables[0]).collect()}
    assert got == {"a": (D1, 2, 2), "b": (D0, 1, 1), "n": (D8, 5, 3), "m": (D8, 6, 1)}


def test_streams_equal_the_batch_reports(spark, tables, tmp_path):
    files, caches, players = tables
    for name, df in (("stat_files", files), ("name_caches", caches), ("player_registry", players)):
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    root = str(tmp_path / "streams")
    assert _set(jobs.stream_daily_active(spark, str(tmp_path), root)) == DAILY
    summary = jobs.stream_landing_summary(spark, str(tmp_path), root)
    assert {r[0]: tuple(r)[1:8] for r in summary.collect()} == SUMMARY


def test_numbers_of_any_length_are_kept(spark):
    text = '{"stats":{},"seed":1234567890123456789012345678901234567890123}'
    files = spark.createDataFrame([(1, D0, D0, "stats/a.json", text)], STAT_FILES_SCHEMA)
    assert json.loads(landing.raw_documents(files).first().stats_json) == json.loads(text)


def test_reach_quantiles_and_detail(spark):
    rows = [(f"p{i}", "custom", "minecraft:play_time", Decimal(72000 * i), D0) for i in range(1, 101)]
    rows += [("p1", "mined", "dirt", Decimal(1), D0), ("p1", "mined", "stone", Decimal(7), D0),
             ("p2", "mined", "stone", None, D0)]
    counters = spark.createDataFrame(rows, COUNTERS_SCHEMA)
    players = spark.createDataFrame([("p1", "Ann", D0, D0), ("p2", "Bo", D0, D0)], PLAYERS_SCHEMA)
    assert _set(reports.approx_key_reach(counters)) == {
        ("custom", "minecraft:play_time", 100.0), ("mined", "dirt", 1.0), ("mined", "stone", 2.0)}
    assert [float(r.hours_played) for r in reports.approx_playtime_quantiles(counters).orderBy("quantile").collect()] == [
        50, 90, 99]
    detail = reports.player_section_detail(players, counters, "ANN").collect()
    assert [tuple(r) for r in detail] == [("Ann", "stone", 7), ("Ann", "dirt", 1)]


def test_reports_shuffle_counters_once(spark):
    counters = spark.createDataFrame([], COUNTERS_SCHEMA)
    for report in (reports.key_popularity(counters), reports.player_section_totals(counters)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_monthly_leaderboards(tables):
    files, _, players = tables
    board = activity.monthly_leaderboards(activity.counter_deltas(files), players)
    # a: stone grew by 5, dirt from nothing to 2; n's only change is a fall.
    assert _set(board) == {(date(2026, 9, 1), "mined", 1, "a", "Ann", Decimal(7))}
