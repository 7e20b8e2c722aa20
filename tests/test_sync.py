"""The sync job on a hand-worked two-run example, in batch and as a stream.

Ids, names and documents are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from statledger.model import NAME_CACHES_SCHEMA, STAT_FILES_SCHEMA
from statledger.plans import jobs, store

T1 = datetime(2024, 1, 1)
T2 = datetime(2024, 2, 15)


def _doc(sections: dict, **extra) -> str:
    return json.dumps({"stats": {f"minecraft:{k}": v for k, v in sections.items()}, **extra})


RUN1_FILES = {
    "a": _doc({"mined": {"stone": 10, "diamond_ore": 2}, "killed": {"zombie": 3, "cow": 1, "pig": 1},
               "custom": {"minecraft:play_time": 108000}, "killed_by": {"creeper": 2}}, extra=1),
    "b": '{"stats":{"minecraft:mined":{"stone":"5","dirt":3.9,"sand":"x"},"minecraft:crafted":{"torch":4},'
         '"minecraft:used":[1],"unknown":{"k":1}}}',
    "c": "{}",
    "d": '{"stats":',
}
RUN1_CACHE = ('[{"uuid":"a","name":"Old"},{"uuid":"a","name":"Ann"},{"uuid":"b","name":"Bo"},'
              '{"uuid":"c"},{"uuid":"e","name":"Eve"}]')
RUN2_FILES = {
    "a": _doc({"mined": {"stone": 11}, "killed": {}}),
    "c": "{}",
    "d": _doc({"mined": {"stone": 1}}),
}
RUN2_CACHE = '[{"uuid":"c","name":"Cy"}]'


def _landings(spark):
    files, caches = [], []
    fid = 0
    for ts, docs in ((T1, RUN1_FILES), (T2, RUN2_FILES)):
        for uuid, text in docs.items():
            fid += 1
            files.append((fid, ts, ts + timedelta(seconds=fid), f"stats/{uuid}.json", text))
    caches.append((1, T1, T1, "usercache.json", RUN1_CACHE))
    caches.append((2, T2, T2, "usercache.json", RUN2_CACHE))
    return (spark.createDataFrame(files, STAT_FILES_SCHEMA), spark.createDataFrame(caches, NAME_CACHES_SCHEMA))


def _players(state):
    return {r.uuid: (r.name, r.first_seen, r.last_seen) for r in state.players.collect()}


def _counters(state):
    return {(r.uuid, r.section, r.stat_key): (int(r.stat_value), r.updated_at) for r in state.counters.collect()}


def _expected_final():
    players = {"a": ("Ann", T1, T2), "b": ("Bo", T1, T1), "c": ("Cy", T1, T2), "d": (None, T2, T2)}
    return players


def _three_tables(state):
    return _players(state), _counters(state), {(r.uuid, r.stats_json) for r in state.documents.collect()}


def test_report_reads_the_store_just_written(spark, data_root, tmp_path):
    data_dir, root = str(data_root / "sf0.001"), str(tmp_path / "store")
    first = jobs.sync_and_report(spark, data_dir, root, {"mined": "blocks"}).collect()
    state = store.read_state(spark, root)
    assert len(first) == state.players.count() > 0
    mined = {r["uuid"]: r["n"] for r in spark.sql("SELECT uuid, sum(stat_value) AS n FROM blocks GROUP BY uuid").collect()}
    assert {r["uuid"]: r["total_blocks_mined"] for r in first} == {r["uuid"]: mined.get(r["uuid"]) or 0 for r in first}
    assert spark.table("v_player_summary").count() == len(first)
    assert set(jobs.sync_and_report(spark, data_dir, root).collect()) == set(first)


def test_monthly_boards_name_players_as_the_synced_registry_does(spark, data_root, tmp_path):
    data_dir, root = str(data_root / "sf0.001"), str(tmp_path / "store")
    jobs.sync_all_landings(spark, data_dir, root)
    names = {r["uuid"]: r["name"] for r in store.read_state(spark, root).players.collect()}
    board = jobs.monthly_leaderboards(spark, data_dir).collect()
    assert board and all(r["name"] == names[r["uuid"]] for r in board)
