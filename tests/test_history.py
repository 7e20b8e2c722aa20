"""Histories over all landings, against a plain replay of one landing after the other."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

import brute
from statledger.functions.arith import ts_literal
from statledger.operators.history import counters_as_of
from statledger.plans import jobs
from statledger.sources.tables import read_table


def _replayed(files, stored):
    """(history rows, vanished rows, counters after half of the landings) by applying every landing in turn."""
    held, periods, versions = defaultdict(dict), [], defaultdict(int)  # held: group -> key -> (value, updated_at, held since)
    for r in stored:
        held[r.uuid, r.section][r.stat_key] = (r.stat_value, r.updated_at, None)
    supported, vanished, open_gaps = set(held), [], {}
    landings = defaultdict(list)
    for copy in brute.counting_copies(files):
        reason, doc = brute.classify(copy["uuid"], copy["text"])
        if reason is None:
            landings[copy["snapshot_ts"]].append((copy["uuid"], doc))

    def close(group, key, at):
        versions[group, key] += 1
        value, _, since = held[group].pop(key)
        periods.append((*group, key, versions[group, key], value, since, at))

    middle = sorted(landings)[len(landings) // 2]
    for at in sorted(landings):
        for uuid, doc in landings[at]:
            new = defaultdict(dict)
            for section, key, kind, value in brute.entries(doc):
                if kind == "int":
                    new[section][key] = value
            for section in brute.SECTIONS:
                group = (uuid, section)
                old = held.get(group, {})
                if not new[section]:
                    if group in supported:
                        stats = doc.get("stats", {})
                        raw = stats.get("minecraft:" + section)
                        state = ("absent" if "minecraft:" + section not in stats else "not_object" if not isinstance(raw, dict)
                                 else "invalid" if raw else "empty")
                        open_gaps[group] = len(vanished)
                        vanished.append([*group, at, state, len(old), max(v[1] for v in old.values()), None])
                        supported.discard(group)
                    continue
                if group in open_gaps:
                    vanished[open_gaps.pop(group)][-1] = at
                supported.add(group)
                for key, (value, _, _) in list(old.items()):
                    if value is None or value != new[section].get(key):
                        close(group, key, at)
                for key, value in new[section].items():
                    held[group][key] = (value, at, held[group][key][2] if key in held[group] else at)
        if at == middle:
            after = {(*group, key): v[0] for group, keys in held.items() for key, v in keys.items()}
    for group in held:
        for key in sorted(held[group]):
            close(group, key, None)
    return periods, [tuple(v) for v in vanished], middle, after


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def replayed(request, spark, data_root):
    folder = str(data_root / request.param)
    files = [r.asDict() for r in read_table(spark, folder, "stat_files").collect()]
    return folder, _replayed(files, read_table(spark, folder, "stored_counters").collect())


def _plain(rows):
    return sorted((tuple(int(v) if hasattr(v, "as_tuple") else v for v in r) for r in rows), key=str)


def test_history_holds_every_value_with_its_period(spark, replayed, tmp_path):
    folder, (periods, _, middle, after) = replayed
    history = jobs.counter_history(spark, folder, str(tmp_path / "history"))
    assert _plain(history.collect()) == _plain(periods)
    then = {(r.uuid, r.section, r.stat_key): r.stat_value for r in counters_as_of(history, ts_literal(middle)).collect()}
    assert then == after


def test_open_periods_are_the_synced_counters(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    columns = ["uuid", "section", "stat_key", "stat_value"]
    now = counters_as_of(jobs.counter_history(spark, folder)).select(columns)
    synced = jobs.sync_all_landings(spark, folder, str(tmp_path / "store")).select(columns)
    assert now.exceptAll(synced).isEmpty() and synced.exceptAll(now).isEmpty()


def test_sections_that_vanished(spark, replayed):
    folder, (_, vanished, *_) = replayed
    found = jobs.vanished_sections_history(spark, folder)
    assert _plain(found.collect()) == _plain(vanished)


def test_first_landing_agrees_with_its_stale_sections(spark, data_root):
    folder = str(data_root / "odd")
    columns = ["uuid", "section", "state", "row_count", "last_updated"]
    first = jobs.vanished_sections_history(spark, folder).where(F.col("snapshot_ts") == datetime(2026, 9, 1)).select(columns)
    stale = jobs.stale_sections(spark, folder).select(columns)
    assert stale.count() > 0 and first.exceptAll(stale).isEmpty() and stale.exceptAll(first).isEmpty()
