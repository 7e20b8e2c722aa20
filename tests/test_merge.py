"""Merge, audit and maintenance operators on tiny tables built here (ids are made up)."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from statledger.functions.arith import ts_literal
from statledger.model import COUNTERS_SCHEMA, DOCUMENTS_SCHEMA, PLAYERS_SCHEMA, STAT_FILES_SCHEMA
from statledger.operators import landing, merge

T0 = datetime(2024, 1, 1)
T1 = datetime(2024, 2, 1)


@pytest.fixture()
def state(spark):
    players = spark.createDataFrame([
        ("a", "Ann", T0, T0), ("b", None, T0, T0), ("c", "Cy", T0, T0)], PLAYERS_SCHEMA)
    documents = spark.createDataFrame([
        ("a", json.dumps({"stats": {"minecraft:mined": {"stone": 5, "dirt": 2}}}), T0),
        ("b", "{}", T0)], DOCUMENTS_SCHEMA)
    counters = spark.createDataFrame([
        ("a", "mined", "stone", Decimal(5), T0),
        ("a", "mined", "sand", Decimal(1), T0),
        ("a", "killed", "zombie", Decimal(3), T0),
        ("b", "mined", "stone", None, T0),
        ("c", "used", "torch", Decimal(9), T0)], COUNTERS_SCHEMA)
    return players, documents, counters


def _landing(spark):
    docs = {
        "a": {"stats": {"minecraft:mined": {"stone": 4}, "minecraft:killed": {}}},
        "c": {"stats": {"minecraft:used": [1], "minecraft:crafted": {"x": "no"}}},
    }
    rows = [(i, T1, T1, f"stats/{u}.json", json.dumps(d)) for i, (u, d) in enumerate(docs.items())]
    return spark.createDataFrame(rows, STAT_FILES_SCHEMA)


def _new_counters(files):
    return landing.counters_of(landing.accepted_copies(files)).drop("snapshot_ts")


def test_replace_sections_and_audits(spark, state):
    _, _, counters = state
    new = _new_counters(_landing(spark))
    replaced = {(r.uuid, r.section, r.stat_key): (r.stat_value, r.updated_at)
                for r in merge.replace_sections(counters, new, ts_literal(T1)).collect()}
    assert replaced == {
        ("a", "mined", "stone"): (Decimal(4), T1),
        ("a", "killed", "zombie"): (Decimal(3), T0),
        ("b", "mined", "stone"): (None, T0),
        ("c", "used", "torch"): (Decimal(9), T0),
    }
    vanished = [(r.uuid, r.stat_key) for r in merge.vanished_counter_keys(counters, new).collect()]
    assert vanished == [("a", "sand")]
    falls = [(r.stat_key, r.old_value, r.new_value, r.fall) for r in merge.counter_regressions(counters, new).collect()]
    assert falls == [("stone", Decimal(5), Decimal(4), Decimal(1))]
    states = landing.section_states(landing.accepted_copies(_landing(spark)))
    stale = {(r.uuid, r.section): (r.state, r.row_count) for r in merge.stale_sections(counters, states).collect()}
    assert stale == {("a", "killed"): ("empty", 1), ("c", "used"): ("not_object", 1)}


def test_upsert_players(spark, state):
    players, _, _ = state
    seen = spark.createDataFrame([("a", None), ("d", "Dee")], "uuid string, name string")
    got = {r.uuid: (r.name, r.first_seen, r.last_seen)
           for r in merge.upsert_players(players, seen, ts_literal(T1)).collect()}
    assert got == {"a": ("Ann", T0, T1), "b": (None, T0, T0), "c": ("Cy", T0, T0), "d": ("Dee", T1, T1)}


def test_upsert_raw(spark, state):
    _, documents, _ = state
    batch = spark.createDataFrame([("b", '{"stats":{}}'), ("d", "{ }")], "uuid string, stats_json string")
    got = {r.uuid: (r.stats_json, r.updated_at) for r in merge.upsert_raw(documents, batch, ts_literal(T1)).collect()}
    kept = '{"stats": {"minecraft:mined": {"stone": 5, "dirt": 2}}}'
    assert got == {"a": (kept, T0), "b": ('{"stats":{}}', T1), "d": ("{ }", T1)}


def test_raw_counter_mismatch(spark, state):
    _, documents, counters = state
    got = {(r.uuid, r.section, r.stat_key): (r.kind, r.doc_value, r.counter_value)
           for r in merge.raw_counter_mismatch(documents, counters).collect()}
    assert got == {
        ("a", "mined", "dirt"): ("document_only", Decimal(2), None),
        ("a", "mined", "sand"): ("counters_only", None, Decimal(1)),
        ("a", "killed", "zombie"): ("counters_only", None, Decimal(3)),
        ("b", "mined", "stone"): ("counters_only", None, None),
        ("c", "used", "torch"): ("counters_only", None, Decimal(9)),
    }


def test_cascades(spark, state):
    players, documents, counters = state
    doomed = spark.createDataFrame([("a",)], "uuid string")
    kept = merge.cascade_delete(players, documents, counters, doomed)
    assert [t.where(F.col("uuid") == "a").count() for t in kept] == [0, 0, 0]
    assert [t.count() for t in kept] == [2, 1, 2]

    mapping = spark.createDataFrame([("b", "B"), ("c", "a")], "old_uuid string, new_uuid string")
    clashes = {r.old_uuid for r in merge.rekey_collisions(state, mapping).collect()}
    assert clashes == {"c"}
    onto_moved = spark.createDataFrame([("a", "b"), ("b", "x")], "old_uuid string, new_uuid string")
    assert [r.old_uuid for r in merge.rekey_collisions(state, onto_moved).distinct().collect()] == ["a"]
    ok = spark.createDataFrame([("b", "B")], "old_uuid string, new_uuid string")
    assert merge.rekey_collisions(state, ok).count() == 0
    new_players, new_docs, new_counters = merge.cascade_rekey(players, documents, counters, ok)
    assert sorted(r.uuid for r in new_players.collect()) == ["B", "a", "c"]
    assert new_counters.where(F.col("uuid") == "B").count() == 1
    report = [tuple(r) for r in merge.rekey_report(documents, counters, ok).collect()]
    assert report == [("b", "B", 1, 1)]


def test_evolve_schema(spark):
    old = spark.createDataFrame([("a", None, "k")], "uuid string, stats_json string, stat_key string")
    evolved = merge.evolve_schema(old.select("uuid"), COUNTERS_SCHEMA, ts_literal(T1)).first()
    assert (evolved.section, evolved.stat_key, evolved.stat_value, evolved.updated_at) == (None, "", None, T1)
    current = spark.createDataFrame([], PLAYERS_SCHEMA)
    assert merge.evolve_schema(current, PLAYERS_SCHEMA, ts_literal(T1)) is current


def test_state_violations(spark, state):
    players, documents, counters = state
    extra = spark.createDataFrame([
        ("a", "mined", "stone", Decimal(1), T0),
        ("zz", "mined", "stone", Decimal(1), T0),
        (None, "mined", "stone", Decimal(1), T0)], COUNTERS_SCHEMA)
    found = {(r.table_name, r.rule, r.uuid, r.detail)
             for r in merge.state_violations(players, documents, counters.unionByName(extra)).collect()}
    assert found == {
        ("stored_counters", "duplicate_key", "a", None),
        ("stored_counters", "orphan", "zz", None),
        ("stored_counters", "null_key", None, "uuid"),
    }
