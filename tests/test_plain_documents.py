"""Ordinary stat documents are read without converting single values, with the same results.  All documents are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

import brute
from statledger.functions.documents import plain_entries, plain_stats, repeats_a_key
from statledger.model import SECTIONS, STAT_FILES_SCHEMA
from statledger.operators import activity, landing
from statledger.operators.history import section_support
from statledger.sources.landings import counting_copies

T0 = datetime(2026, 9, 1)
PLAIN = {
    "usual": '{"stats":{"minecraft:mined":{"minecraft:stone":12,"b/c":0},"minecraft:killed_by":{"\u00e9\U0001f40d":999999999999999999}},"DataVersion":3}',
    "no_counters": '{"stats":{"minecraft:used":{}}}',
    "no_sections": '{"stats":{}}',
    "long": json.dumps({"stats": {"minecraft:used": {f"k{i}": i for i in range(100_000)}}}, separators=(",", ":")),
}
OTHER = {
    "leading_zero": '{"stats":{"minecraft:mined":{"a":01}}}',
    "last_comma": '{"stats":{"minecraft:mined":{"a":1,}}}',
    "section_comma": '{"stats":{"minecraft:mined":{"a":1},}}',
    "trailing": '{"stats":{"minecraft:mined":{"a":1}}}}',
    "long_key": '{"stats":{"minecraft:mined":{"' + "k" * 97 + '":1}}}',
    "escaped": '{"stats":{"minecraft:mined":{"a\\"b":1}}}',
    "float": '{"stats":{"minecraft:mined":{"a":1.5,"b":2}}}',
    "big": '{"stats":{"minecraft:mined":{"a":18446744073709551615}}}',
    "unknown": '{"stats":{"minecraft:walked":{"a":1},"minecraft:mined":{"b":1}}}',
}
REPEATED = {
    "key_twice": '{"stats":{"minecraft:mined":{"a":1,"b":2,"a":3}}}',
    "section_twice": '{"stats":{"minecraft:mined":{"a":1},"minecraft:mined":{"b":2}}}',
}


@pytest.fixture(scope="module")
def files(spark):
    texts = PLAIN | OTHER | REPEATED
    return spark.createDataFrame([(i, T0, T0, f"stats/{name}.json", text) for i, (name, text) in enumerate(texts.items())], STAT_FILES_SCHEMA)


def test_only_ordinary_documents_are_plain(files):
    read = files.select(F.regexp_extract("path", "/(.*)[.]", 1).alias("name"), plain_stats(F.col("text")).alias("stats"))
    found = read.where("stats IS NOT NULL").select("name", repeats_a_key(F.col("stats")), F.size(plain_entries(F.col("stats")))).collect()
    assert {r[0]: r[2] for r in found if not r[1]} == {"usual": 3, "no_counters": 0, "no_sections": 0, "long": 100_000}
    assert {r[0] for r in found if r[1]} == REPEATED.keys()


def test_plain_and_other_documents_match_brute_force(files):
    rows = [r.asDict() for r in files.collect()]
    assert sorted(tuple(r) for r in landing.reject_documents(files).collect()) == sorted(brute.reject_documents(rows))
    got = sorted((a, b, c, d, int(e)) for a, b, c, d, e in landing.landing_counters(files).collect())
    assert got == sorted(brute.landing_counters(rows))


def test_growth_needs_one_shuffle_and_no_stored_copy(spark):
    rows = [(i, T0 + timedelta(days=i), T0, "stats/a.json", '{"stats":{"minecraft:mined":{"x/y":%d,"new%d":1}}}' % (i * i, i)) for i in range(3)]
    deltas = activity.counter_deltas(spark.createDataFrame(rows, STAT_FILES_SCHEMA))
    assert {(r.snapshot_ts.day, r.section, r.stat_key, r.prev_value, r.delta) for r in deltas.collect()} == {
        (2, "mined", "x/y", 0, 1), (2, "mined", "new1", None, None), (3, "mined", "x/y", 1, 3), (3, "mined", "new2", None, None)}
    plan = deltas._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[2] or deltas._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_sections_of_a_copy_are_whole(files):
    accepted = landing.accepted_copies(files)
    got = {(r.uuid, r.section, h.stat_key, h.stat_value) for r in landing.section_counters(accepted).collect() for h in r.held}
    assert got == {(r.uuid, r.section, r.stat_key, r.stat_value) for r in landing.counters_of(accepted).collect()}
    assert sorted((r.uuid, r.section) for r in landing.touched_sections(accepted).collect()) == sorted({g[:2] for g in got})


def test_sections_of_plain_documents_are_counted_without_conversion(spark):
    plain = '{"stats":{"minecraft:mined":{"minecraft:stone":3,"minecraft:dirt":1},"minecraft:used":{}}}'
    texts = {"plain": plain, "spaced": plain.replace(":{", ": {")}
    judged = landing.read_copies(spark.createDataFrame(
        [(T0, uuid, text) for uuid, text in texts.items()], "snapshot_ts timestamp_ntz, uuid string, text string"))
    assert {r.uuid for r in judged.where("plain IS NOT NULL").collect()} == {"plain"}
    found = {(r.uuid, r.section): (r.n, r.state) for r in section_support(judged).collect()}
    for uuid in texts:
        assert {s: found[uuid, s] for s in SECTIONS} == {s: (0, "absent") for s in SECTIONS} | {"mined": (2, None), "used": (0, "empty")}


def test_copies_are_put_in_order_without_their_parsed_counters(files, capsys):
    landing.last_words(landing.read_copies(counting_copies(files))).explain("formatted")
    sorts = [step for step in capsys.readouterr().out.split("\n\n") if ") Sort" in step]
    assert len(sorts) == 2 and all("text#" in step and "plain#" not in step and "converted#" not in step for step in sorts)
