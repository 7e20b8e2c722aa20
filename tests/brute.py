"""Plain-Python versions of the landing rules, used to check the Spark jobs.

These follow the rules literally with ``json.loads`` on each text; they are slow
and single-machine by design and only ever run on the small test tables.
"""

from __future__ import annotations

import json
import math
import re

SECTIONS = ("used", "mined", "broken", "custom", "killed", "crafted", "dropped", "killed_by", "picked_up")
STAT_PATH = re.compile(r"stats/([^/]+)\.json")
INT_STRING = re.compile(r"[ \t\n\r\f\v]*[+-]?[0-9]+(?:_[0-9]+)*[ \t\n\r\f\v]*")
MAX_COUNTER = 2 ** 64 - 1


class _NonFinite(Exception):
    pass


def _reject_constant(token):
    raise _NonFinite(token)


def convert(value):
    """(kind, int or None) for one counter value."""
    if isinstance(value, bool):
        return "int", int(value)
    if isinstance(value, int):
        return "int", value
    if isinstance(value, float):
        return "int", int(value)
    if isinstance(value, str):
        if INT_STRING.fullmatch(value):
            return "int", int(value)
        return "string", None
    if value is None:
        return "null", None
    if isinstance(value, list):
        return "array", None
    return "object", None


def classify(uuid, text):
    """(reason or None, doc or None) for one counting copy."""
    if text is None:
        return "unreadable", None
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except _NonFinite:
        try:
            json.loads(text)
            return "bad_number", None
        except ValueError:
            return "not_json", None
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    if "stats" in doc and not isinstance(doc["stats"], dict):
        return "bad_stats", None
    if len(uuid) > 36:
        return "limits", doc
    for section, key, kind, value in entries(doc):
        if kind == "int" and (value < 0 or value > MAX_COUNTER or len(key) > 96):
            return "limits", doc
    return None, doc


def entries(doc):
    stats = doc.get("stats", {})
    for section in SECTIONS:
        values = stats.get("minecraft:" + section)
        if not isinstance(values, dict):
            continue
        for key, value in values.items():
            kind, number = convert(value)
            yield section, key, kind, number


def counting_copies(rows):
    """rows: dicts with file_id, snapshot_ts, landed_at, path, text."""
    best = {}
    for r in rows:
        if r["path"] is None:
            continue
        m = STAT_PATH.fullmatch(r["path"])
        if not m:
            continue
        k = (r["snapshot_ts"], r["path"])
        if k not in best or (r["landed_at"], r["file_id"]) > (best[k]["landed_at"], best[k]["file_id"]):
            best[k] = dict(r, uuid=m.group(1))
    return list(best.values())


def landing_counters(rows):
    out = []
    for c in counting_copies(rows):
        reason, doc = classify(c["uuid"], c["text"])
        if reason is None:
            for section, key, kind, value in entries(doc):
                if kind == "int":
                    out.append((c["snapshot_ts"], c["uuid"], section, key, value))
    return out


def reject_documents(rows):
    out = []
    for c in counting_copies(rows):
        reason, _ = classify(c["uuid"], c["text"])
        if reason is not None:
            out.append((c["file_id"], c["snapshot_ts"], c["uuid"], reason))
    return out


def is_finite_json(value):
    if isinstance(value, float):
        return math.isfinite(value)
    if isinstance(value, dict):
        return all(is_finite_json(v) for v in value.values())
    if isinstance(value, list):
        return all(is_finite_json(v) for v in value)
    return True
