"""A store in use takes in new copies without rewriting other players. Ids and texts are made up for the test."""

from __future__ import annotations

from datetime import datetime

from statledger.model import STAT_FILES_SCHEMA
from statledger.plans import jobs, store
from statledger.sources.tables import empty_table

T1, T2, T3 = datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2024, 1, 3)


def test_one_player_rewrites_one_bucket(spark, tmp_path):
    root, caches = str(tmp_path), empty_table(spark, "name_caches")
    text = '{"stats":{"minecraft:mined":{"a":%d,"b":1},"minecraft:used":{"c":1}}}'
    first = spark.createDataFrame([(i, T1, T1, f"stats/p{i}.json", text % i) for i in range(40)], STAT_FILES_SCHEMA)
    assert jobs.incremental_sync(spark, first, caches, root).where("change = 'added'").count() == 120
    before = store.latest_commit(spark, root).parts
    late = [(90, T1, T2, "stats/p7.json", '{"stats":{"minecraft:mined":{"a":7,"b":2,"d":3}}}')]
    files = first.unionByName(spark.createDataFrame(late, STAT_FILES_SCHEMA))
    changes = {tuple(r)[2:] for r in jobs.incremental_sync(spark, files, caches, root).collect()}
    assert changes == {("b", "changed", 1, 2), ("d", "added", None, 3), ("c", "removed", 1, None)}
    after = store.latest_commit(spark, root).parts
    assert {name: len({*after[name]} - {*paths}) for name, paths in before.items()} == dict.fromkeys(before, 1)
    assert store.read_state(spark, root).players.count() == 40
    assert jobs.incremental_sync(spark, files, caches, root).count() == 0 and store.latest_commit(spark, root).parts == after
