"""Landing jobs against plain-Python versions of the same rules."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

import brute
from statledger.model import STAT_FILES_SCHEMA
from statledger.operators import landing
from statledger.sources.landings import scan_name_cache, scan_stat_files
from statledger.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]
T0 = datetime(2026, 9, 1)


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=FOLDERS)
def landed(request, spark, data_root):
    files = read_table(spark, str(data_root / request.param), "stat_files")
    caches = read_table(spark, str(data_root / request.param), "name_caches")
    return files, _rows(files), caches, _rows(caches)


def test_reject_documents_match_brute_force(landed):
    files, rows, _, _ = landed
    got = sorted(tuple(r) for r in landing.reject_documents(files).collect())
    assert got == sorted(brute.reject_documents(rows))


def test_landing_counters_match_brute_force(landed):
    files, rows, _, _ = landed
    got = sorted((a, b, c, d, int(e)) for a, b, c, d, e in landing.landing_counters(files).collect())
    assert got == sorted(brute.landing_counters(rows))


def test_scan_stat_files_keeps_latest_copy(landed):
    files, rows, _, _ = landed
    got = sorted((r.snapshot_ts, r.uuid, r.file_id) for r in scan_stat_files(files).collect())
    expected = sorted((c["snapshot_ts"], c["uuid"], c["file_id"]) for c in brute.counting_copies(rows))
    assert got == expected


def test_raw_documents_round_trip(landed):
    files, rows, _, _ = landed
    by_key = {(c["snapshot_ts"], c["uuid"]): c for c in brute.counting_copies(rows)}
    got = landing.raw_documents(files).collect()
    accepted = {k for k, c in by_key.items() if brute.classify(c["uuid"], c["text"])[0] is None}
    assert {(r.snapshot_ts, r.uuid) for r in got} == accepted
    for r in got:
        assert json.loads(r.stats_json) == json.loads(by_key[(r.snapshot_ts, r.uuid)]["text"])


def test_dropped_entries_match_brute_force(landed):
    files, rows, _, _ = landed
    expected = set()
    for c in brute.counting_copies(rows):
        reason, doc = brute.classify(c["uuid"], c["text"])
        if reason is None:
            for section, key, kind, _ in brute.entries(doc):
                if kind != "int":
                    expected.add((c["snapshot_ts"], c["uuid"], section, key, kind))
    got = {tuple(r) for r in landing.dropped_counter_entries(files).collect()}
    assert got == expected


def _brute_cache_entries(cache_rows):
    out = []
    for c in cache_rows:
        if c["text"] is None:
            continue
        try:
            doc = json.loads(c["text"], parse_constant=brute._reject_constant)
        except (ValueError, brute._NonFinite):
            continue
        if not isinstance(doc, list):
            continue
        for pos, e in enumerate(doc):
            if (isinstance(e, dict) and isinstance(e.get("uuid"), str) and "name" in e
                    and (e["name"] is None or isinstance(e["name"], str))):
                out.append((c["cache_id"], c["snapshot_ts"], c["landed_at"], pos, e["uuid"], e["name"]))
    return out


def test_scan_name_cache_matches_brute_force(landed):
    _, _, caches, cache_rows = landed
    got = sorted(tuple(r) for r in scan_name_cache(caches).collect())
    expected = sorted((a, b, d, e, f) for a, b, _, d, e, f in _brute_cache_entries(cache_rows))
    assert got == expected


def test_cache_names_last_entry_wins(landed):
    _, _, caches, cache_rows = landed
    best = {}
    for cache_id, ts, landed_at, pos, uuid, name in _brute_cache_entries(cache_rows):
        if name is not None and len(name) > 32:
            continue
        order = (landed_at, cache_id, pos)
        if (ts, uuid) not in best or order > best[(ts, uuid)][0]:
            best[(ts, uuid)] = (order, name)
    expected = sorted((ts, uuid, v[1]) for (ts, uuid), v in best.items())
    got = sorted(tuple(r) for r in landing.cache_names(caches).collect())
    assert got == expected


# Hand-built copies covering the value rules and every reject reason.  All
# documents and ids here are made up for the test.
VALUES_DOC = (
    '{"stats":{"minecraft:mined":{"zero":0,"five":5,"float":3.9,"neg_half":-0.5,"exp":1e3,'
    '"yes":true,"no":false,"s12":"12","spaced":" 7 ","plus":"+8","under":"1_000",'
    '"sfloat":"3.9","abc":"abc","empty":"","nul":null,"arr":[1],"obj":{"a":1},'
    '"max":18446744073709551615,"dup":1,"dup":2},"mined":{"x":1},"minecraft:used":[1]},"extra":1}'
)
EDGE_TEXTS = {
    "values": VALUES_DOC,
    "empty_doc": "{}",
    "no_stats": '{"DataVersion":1}',
    "pretty": '{\n  "stats": {\n    "minecraft:killed": {"zombie": 3}\n  }\n}\n',
    "negative": '{"stats":{"minecraft:mined":{"a":-4}}}',
    "too_big": '{"stats":{"minecraft:mined":{"a":18446744073709551616}}}',
    "huge_float": '{"stats":{"minecraft:mined":{"a":1e300}}}',
    "long_key": '{"stats":{"minecraft:mined":{"' + "k" * 97 + '":1}}}',
    "long_key_dropped_value": '{"stats":{"minecraft:mined":{"' + "k" * 97 + '":"x"}}}',
    "empty_text": "",
    "truncated": '{"stats":{"minecraft:mined":{"a":1}',
    "bom": '﻿{"stats":{}}',
    "trailing": '{"stats":{}} x',
    "two_values": '{"stats":{}} {"stats":{}}',
    "root_array": "[1]",
    "root_null": "null",
    "stats_null": '{"stats":null}',
    "stats_list": '{"stats":[1]}',
    "nan": '{"stats":{"minecraft:mined":{"a":NaN}}}',
    "infinity": '{"x":-Infinity,"stats":{}}',
    "nan_in_string": '{"stats":{"minecraft:mined":{"a":"NaN"}}}',
}
EXPECTED_REASONS = {
    "values": None, "empty_doc": None, "no_stats": None, "pretty": None, "nan_in_string": None,
    "long_key_dropped_value": None,
    "negative": "limits", "too_big": "limits", "huge_float": "limits", "long_key": "limits",
    "empty_text": "not_json", "truncated": "not_json", "bom": "not_json", "trailing": "not_json",
    "two_values": "not_json", "root_array": "not_object", "root_null": "not_object",
    "stats_null": "bad_stats", "stats_list": "bad_stats", "nan": "bad_number", "infinity": "bad_number",
    "unreadable": "unreadable",
}


@pytest.fixture(scope="module")
def edge_files(spark):
    rows = []
    for i, (name, text) in enumerate(sorted(EDGE_TEXTS.items())):
        rows.append((i, T0, T0 + timedelta(minutes=i), f"stats/{name}.json", text))
    n = len(rows)
    rows.append((n, T0, T0, "stats/unreadable.json", None))
    # A superseded copy and other paths that are not stat files.
    rows.append((n + 1, T0, T0 - timedelta(minutes=5), "stats/values.json", "not json at all"))
    rows.append((n + 2, T0, T0, "stats/notes.txt", "{}"))
    rows.append((n + 3, T0, T0, "stats/sub/x.json", "{}"))
    rows.append((n + 4, T0, T0, "stats/values.JSON", "{}"))
    rows.append((n + 5, T0, T0, "stats/values.json.bak", "{}"))
    return spark.createDataFrame(rows, STAT_FILES_SCHEMA)


def test_edge_reasons(edge_files):
    got = {r.uuid: r.reason for r in landing.classify_copies(edge_files).collect()}
    assert got == EXPECTED_REASONS
    rows = _rows(edge_files)
    assert sorted(tuple(r) for r in landing.reject_documents(edge_files).collect()) == sorted(
        brute.reject_documents(rows))


def test_edge_values(edge_files):
    counters = {(r.uuid, r.section, r.stat_key): int(r.stat_value)
                for r in landing.landing_counters(edge_files).collect()}
    values = {k[2]: v for k, v in counters.items() if k[0] == "values"}
    assert values == {"zero": 0, "five": 5, "float": 3, "neg_half": 0, "exp": 1000, "yes": 1, "no": 0,
                      "s12": 12, "spaced": 7, "plus": 8, "under": 1000, "max": 18446744073709551615,
                      "dup": 2}
    assert counters[("pretty", "killed", "zombie")] == 3
    dropped = {(r.uuid, r.stat_key): r.value_type for r in landing.dropped_counter_entries(edge_files).collect()}
    assert dropped[("values", "sfloat")] == "string"
    assert dropped[("values", "nul")] == "null"
    assert dropped[("values", "arr")] == "array"
    assert dropped[("values", "obj")] == "object"
    assert dropped[("nan_in_string", "a")] == "string"


def test_edge_unknown_sections(edge_files):
    got = {(r.section_field, r.kind): (r.files, r.players) for r in landing.unknown_sections(edge_files).collect()}
    assert got == {("mined", "unknown"): (1, 1), ("minecraft:used", "not_object"): (1, 1)}


def test_duplicate_deliveries_and_late_copies(spark):
    rows = [
        (1, T0, T0 + timedelta(minutes=1), "stats/a.json", "{}"),
        (2, T0, T0 + timedelta(minutes=2), "stats/a.json", "{}"),
        (3, T0, T0 + timedelta(minutes=2), "stats/a.json", '{"x":1}'),
        (4, T0, T0 + timedelta(hours=13, seconds=1, microseconds=5), "stats/b.json", None),
        (5, T0, T0 + timedelta(hours=6), "notes.txt", None),
    ]
    files = spark.createDataFrame(rows, STAT_FILES_SCHEMA)
    dups = landing.duplicate_deliveries(files).collect()
    assert [(d.path, d.copies, d.distinct_texts, d.kept_file_id) for d in dups] == [("stats/a.json", 3, 2, 3)]
    late = landing.late_copies(files).collect()
    assert [(r.file_id, r.delay_seconds, r.runs_missed) for r in late] == [(4, 13 * 3600 + 1, 2)]


def test_edge_rule_violations(edge_files):
    from statledger.operators.merge import landing_violations
    found = sorted((r.uuid, r.rule) for r in landing_violations(landing.classify_copies(edge_files)).collect())
    assert found == [("huge_float", "value_range"), ("long_key", "key_length"),
                     ("negative", "value_range"), ("too_big", "value_range")]
