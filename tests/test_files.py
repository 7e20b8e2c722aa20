"""Reading a world folder of stat files and a name cache from disk.

The files written here are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from statledger.operators import landing
from statledger.plans import jobs
from statledger.plans.store import read_state
from statledger.sources.files import read_name_cache_file, read_stat_folder

RUN = datetime(2024, 1, 1)


@pytest.fixture()
def world(tmp_path):
    stats = tmp_path / "world" / "stats"
    stats.mkdir(parents=True)
    (stats / "a.json").write_text('{"stats":{"minecraft:mined":{"minecraft:stone":10}}}')
    (stats / "b+c.json").write_text('{\n "stats": {"minecraft:killed": {"minecraft:zombie": 2}}\n}')
    (stats / "bad.json").write_text('{"stats":')
    (stats / "notes.txt").write_text("not a stat file")
    (stats / "sub").mkdir()
    (stats / "sub" / "x.json").write_text("{}")
    (tmp_path / "usercache.json").write_text('[{"uuid":"a","name":"Ann"}]')
    return tmp_path


def test_folder_reads_like_a_landing(spark, world):
    files = read_stat_folder(spark, str(world / "world"), RUN)
    assert sorted(r.path for r in files.collect()) == ["stats/a.json", "stats/b+c.json", "stats/bad.json"]
    counters = {(r.uuid, r.stat_key): int(r.stat_value) for r in landing.landing_counters(files).collect()}
    assert counters == {("a", "minecraft:stone"): 10, ("b+c", "minecraft:zombie"): 2}
    assert [(r.uuid, r.reason) for r in landing.reject_documents(files).collect()] == [("bad", "not_json")]


def test_name_cache_file(spark, world):
    caches = read_name_cache_file(spark, str(world / "usercache.json"), RUN)
    assert [(r.uuid, r.name) for r in landing.cache_names(caches).collect()] == [("a", "Ann")]
    missing = read_name_cache_file(spark, str(world / "nope.json"), RUN)
    assert missing.count() == 0


def test_missing_stats_folder_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        read_stat_folder(spark, str(tmp_path / "absent"), RUN).collect()


def test_world_without_files_or_folder(spark, tmp_path):
    (tmp_path / "empty" / "stats").mkdir(parents=True)
    assert jobs.sync_world_folder(spark, str(tmp_path / "empty")).count() == 0
    with pytest.raises(Exception):
        jobs.sync_world_folder(spark, str(tmp_path / "absent"))
