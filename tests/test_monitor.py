"""The report on streamed runs, against plain syncs of what had landed by the end of each run."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

import brute
from statledger.plans import jobs
from statledger.plans.store import State
from statledger.sources.tables import read_table

START = datetime(2026, 9, 1)
SIX_HOURS = timedelta(hours=6)


def _expected(files, caches, players, documents, counters, some=None):
    """Report rows by looking at all copies that had landed by the end of each run; ``some``: only these runs' sizes."""
    def run(row):
        return START + (row["landed_at"] - START) // SIX_HOURS * SIX_HOURS

    by_run, verdict, out = defaultdict(list), {}, {}
    for row in files:
        by_run[run(row)].append(row)
    for row in caches:
        by_run[run(row)] += []
    groups = defaultdict(int)
    for r in counters:
        groups[r.uuid, r.section] += 1
    for at in sorted(by_run):
        taken = brute.counting_copies(by_run[at])
        for c in taken:
            verdict[c["file_id"]] = brute.classify(c["uuid"], c["text"])
        good = sum(verdict[c["file_id"]][0] is None for c in taken)
        out[at] = [len({c["snapshot_ts"] for c in taken}), len(taken), good, len(taken) - good]
        if some and at not in some:
            continue
        held, ids = dict(groups), set()
        landed = brute.counting_copies([r for r in files if r["landed_at"] < at + SIX_HOURS])
        for c in sorted(landed, key=lambda c: c["snapshot_ts"]):
            reason, doc = verdict[c["file_id"]]
            if reason is None:
                ids.add(c["uuid"])
                own = defaultdict(int)
                for section, _, kind, _ in brute.entries(doc):
                    own[section] += kind == "int"
                held |= {(c["uuid"], s): n for s, n in own.items() if n}
        out[at] += [len(ids | {p.uuid for p in players}), len(ids | {d.uuid for d in documents}), sum(held.values())]
    return out


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_report_matches_plain_syncs(spark, data_root, name):
    folder = str(data_root / name)
    tables = [read_table(spark, folder, t).collect() for t in ("stat_files", "name_caches", "player_registry", "stored_documents", "stored_counters")]
    found = {r.run_ts: list(r)[1:] for r in jobs.stream_sync_report(spark, folder).collect()}
    some = set(sorted(found)[::20]) | {max(found)}
    expected = _expected([r.asDict() for r in tables[0]], [r.asDict() for r in tables[1]], *tables[2:], some)
    assert found.keys() == expected.keys()
    assert [at for at, row in expected.items() if found[at][:len(row)] != row] == []
