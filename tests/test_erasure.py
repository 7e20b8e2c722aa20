"""Erasing players from landed files, caches and stores. All ids and names are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from statledger.model import NAME_CACHES_SCHEMA, TABLE_SCHEMAS
from statledger.plans import erasure, jobs, store
from statledger.sources.tables import empty_table

T1, T2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
STONE = '{"stats":{"minecraft:mined":{"stone":1}}}'
CACHE = '[ {"name":"Ann", "uuid":"a", "n":1.50}, 7,{"uuid":"gone","name":"x"} , {"uuid":"Gone"}, null, {"name":"y","uuid":"gone"}]'


@pytest.fixture()
def folder(spark, tmp_path):
    paths = ["stats/a.json", "stats/gone.json", "stats/gone.json.bak", "stats/old/gone.json", "stats/GONE.json", "stats/notes.txt",
             "gone", "stats/gone2.json"]
    files = [(i, T1, T1, p, None if i == 4 else STONE) for i, p in enumerate(paths)] + [(20, T1, T1, "stats/bad.json", "{")]
    caches = [(i, T1, T1, "usercache.json", t) for i, t in enumerate([CACHE, '[{"uuid":"a"}]', "[", None, '{"uuid":"a"}', "[]"])]
    rows = {"stat_files": files, "name_caches": caches, "player_registry": [("a", "Ann", T1, T1), ("gone", "x", T1, T1)],
            "stored_documents": [("gone", "{}", T1)], "stored_counters": [("gone", "used", "k", None, T1), ("a", "used", "k", None, T1)]}
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    return str(tmp_path / "in")


def _report(df):
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


def test_no_trace_is_left(spark, folder, tmp_path):
    ids = spark.createDataFrame([("gone",), ("gone",), (None,), ("never-seen",)], "uuid string")
    out = str(tmp_path / "out")
    assert _report(jobs.erase_players(spark, folder, ids, out)) == {
        "stat_files": (5, 0, 4), "name_caches": (2, 1, 3), "player_registry": (1, 0, 1), "stored_documents": (0, 0, 1), "stored_counters": (1, 0, 1)}
    texts = {r.cache_id: r.text for r in spark.read.parquet(f"{out}/name_caches.parquet").collect()}
    assert texts == {0: '[{"name":"Ann", "uuid":"a", "n":1.50},7,{"uuid":"Gone"},null]', 1: '[{"uuid":"a"}]', 5: "[]"}
    synced = jobs.sync_all_landings(spark, out, str(tmp_path / "store"))
    assert {r.uuid for r in synced.collect()} == {"a", "gone2"}
    again = _report(jobs.erase_players(spark, out, ids, str(tmp_path / "again")))
    assert all(changed == deleted == 0 for _, changed, deleted in again.values())
    assert {r.cache_id: r.text for r in spark.read.parquet(str(tmp_path / "again" / "name_caches.parquet")).collect()} == texts


def test_elements_keep_their_text():
    text = ' [1e400,"a]\\",b" , {"k":[1,{"x":"]"}]},123456789012345678901234567890, NaN ]\n'
    assert erasure.without_elements(text, []) == '[1e400,"a]\\",b",{"k":[1,{"x":"]"}]},123456789012345678901234567890,NaN]'
    assert json.loads(erasure.without_elements(text, [0, 1, 4])) == [{"k": [1, {"x": "]"}]}, 123456789012345678901234567890]
    assert erasure.without_elements("[ ]", [3]) == "[]"


def test_empty_tables(spark, tmp_path):
    for name in TABLE_SCHEMAS:
        empty_table(spark, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    report = _report(jobs.erase_players(spark, str(tmp_path), spark.createDataFrame([], "uuid string"), str(tmp_path / "out")))
    assert len(report) == 5 and set(report.values()) == {(0, 0, 0)}
    assert NAME_CACHES_SCHEMA.names == spark.read.parquet(str(tmp_path / "out" / "name_caches.parquet")).columns
