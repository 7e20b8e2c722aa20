"""Corpus operators on small tables with odd rows, against brute force or exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statledger.llm import embeddings, language, packing, queries, toxicity
from statledger.llm.embeddings import near_vectors
from statledger.llm.leaks import drop_leaks, leaks
from statledger.llm.mixing import mix, take_mix
from statledger.llm.preferences import preference_pairs
from statledger.llm.sharding import assign_shards
from statledger.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates
from statledger.llm.token_counts import PrefixCounter, token_counts

DOCS = "doc_id long, text string, lang string, source string, shard string, fingerprint string"
WORDS = [f"w{i}x{i * 7 % 13}" for i in range(400)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(WORDS * 40)
    texts = ["one two three four five", "One two  three four five", long, long + " end", "", None, "...", "a", " a  b \n", "é ß 中文", "a"]
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (3, "other text of a repeated key", None, "s1", "x", "y"), (None, "no key", "en", "s1", "x", "y")], DOCS)


def test_shards_are_even_and_gapless(docs):
    rows = assign_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, assign_shards(docs, 4).collect()))


def test_one_more_shard_moves_few_rows(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    old, new = (assign_shards(keys, n, headroom=0.2).toPandas().set_index("doc_id")["shard"] for n in (10, 11))
    assert (old.sort_index() != new.sort_index()).mean() < 0.3


def test_mix_meets_its_targets(spark, docs):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 20).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.when(F.col("id") < 4000, "a").otherwise("b")).alias("source"))
    rows = mix(many).select("source", "mix.*").toPandas()
    by = rows.assign(taken=rows["size"] * rows["copies"]).groupby("source", dropna=False)
    assert abs(by["taken"].sum() - by["target"].first()).max() < 40
    assert by["target"].first().sum() == pytest.approx(rows["size"].sum())
    assert rows["copies"].max() <= 3
    assert mix(docs).count() == docs.count() and take_mix(docs).columns == docs.columns


def test_mix_keeps_a_column_of_its_own_name(docs):
    taken = take_mix(docs.withColumn("Mix", F.concat(F.lit("own "), "doc_id")))
    assert taken.columns == [*docs.columns, "Mix"]
    assert all(r.Mix == (None if r.doc_id is None else f"own {r.doc_id}") for r in taken.collect())


def test_simhash_matches_brute_force(docs):
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    marks = {r.fingerprint & (2**64 - 1) for r in rows}
    assert marks == {fingerprint(r.text, 3) for r in docs.collect()}
    for r in rows:
        group, grown = {r.fingerprint & (2**64 - 1)}, True
        while grown:
            more = {m for m in marks if any((m ^ g).bit_count() <= 3 for g in group)}
            grown, group = more != group, more
        assert r.component_id == min((x.doc_id for x in rows if x.fingerprint & (2**64 - 1) in group and x.doc_id is not None), default=None)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({r.component_id for r in rows} - {None})


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 8))
    vectors = np.vstack([base, base[:20] + 0.05 * rng.standard_normal((20, 8)), base[:5] * 2, base[:5]])
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] + [0.0] * 6, [1.0], []]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    assert [found[i].n_links for i in range(len(unit))] == linked.sum(axis=1).tolist()
    for i in range(len(unit)):
        group = {i}
        while len(more := group | {int(j) for g in group for j in np.flatnonzero(linked[g])}) > len(group):
            group = more
        assert found[i].component_id == min(group) and found[i].kept == (i == min(group))
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_links_across_tiles_are_found(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 40)
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.standard_normal((50, 6)), 8, axis=0) + 0.2 * rng.standard_normal((400, 6))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    assert [r.n_links for r in found.orderBy("vec_id").collect()] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()


def test_vectors_of_each_length_are_compared(spark):
    rows = [(0, [1.0, 2.0]), (1, [2.0, 4.0]), (2, [1.0, 2.0]), (3, [1.0, 2.0, 0.0]), (4, [1.0, 2.0, 0.0]), (5, [3.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_preferences_share_their_prompt(spark):
    turns = [(1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "yes"), (1, "rejected", 0, "user", "hi"),
             (1, "rejected", 1, "assistant", "no"), (1, "rejected", 1, "assistant", "no"), (2, "chosen", 0, None, None)]
    rows = {r.pair_id: r for r in preference_pairs(spark.createDataFrame(turns, "pair_id int, side string, turn int, role string, text string")).collect()}
    first = rows[1]
    assert first.prompt == "<|user|>\nhi<|end|>\n" and first.usable and first.n_shared == 1
    for side, text in (("chosen", "yes"), ("rejected", "no")):
        assert [first[side][s.start:s.end] for s in first[f"{side}_spans"]] == [text + "<|end|>\n"]
    assert rows[2].prompt == "" and not rows[2].usable


def test_prefix_counts_equal_the_tokenizer(docs):
    file = tokenizer_file("byte_bpe_50k.json")
    known, counter = Tokenizer.from_file(file), PrefixCounter(open(file, encoding="utf-8").read())
    text = "can't we'll  do\n\n it, you're \t x 12é a   b\n"
    counts = counter.prefixes(text)
    for end in range(1, len(text) + 1):
        assert counts[len(text[:end].encode()) - 1] == len(known.encode(text[:end]).ids)
    rows = token_counts(docs, file, budget=3).collect()
    expected = sorted((len((r.text or "").encode()), len(known.encode(r.text or "").ids)) for r in docs.collect())
    assert sorted((r.n_bytes, r.n_tokens) for r in rows) == expected


def test_stored_prefix_counts_answer_any_cut(spark):
    file = tokenizer_file("byte_bpe_50k.json")
    known = Tokenizer.from_file(file)
    texts = ["Plain words, and more.\nA second line of them.", "wide  space", "é ß 中文 x", "a" * 300 + " b", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in token_counts(docs, file, budget=5, with_prefixes=True).collect():
        text, counts = texts[row.doc_id] or "", np.frombuffer(row.prefix_tokens, "<i4")
        assert len(counts) == row.n_bytes
        ends = [len(text[:end].encode()) for end in range(1, len(text) + 1)]
        assert [counts[end - 1] for end in ends] == [len(known.encode(text[:end]).ids) for end in range(1, len(text) + 1)]
        assert row.n_tokens == (counts[-1] if len(counts) else 0)
        assert row.fit_bytes == max((end for end in ends if counts[end - 1] <= 5), default=0)


def test_token_count_job_stores_every_prefix(spark, data_root, monkeypatch):
    made = []
    monkeypatch.setattr(queries, "token_counts", lambda *args, **options: made.append(token_counts(*args, **options)) or made[0])
    assert "n_tokens" in queries.count_tokens(spark, str(data_root / "sf0.01")).columns
    assert "prefix_tokens" in made[0].columns


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_unpack_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 501, dtype=np.uint32)
    data = packing.pack(ids, bits)
    assert len(data) == -(-501 * bits // 8)
    for first, end in ((0, 501), (13, 14), (250, 499), (5, 5)):
        assert (packing.unpack(data, bits, first, end) == ids[first:end]).all()


def test_token_blocks_round_trip(spark, docs, tmp_path):
    file, path = tokenizer_file("word_bpe_49k.json"), str(tmp_path / "blocks")
    packing.write_token_blocks(docs, path, file, end_id=1, block_ids=50)
    rows = sorted(packing.document_tokens(packing.read_token_blocks(spark, path)).collect(), key=lambda r: r.start)
    known = Tokenizer.from_file(file)
    ids = [known.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()]
    assert sorted((r.n_tokens, r.ids_crc32) for r in rows) == sorted((len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for i in ids)
    assert [r.start for r in rows] == np.concatenate([[0], np.cumsum([r.n_tokens for r in rows])[:-1]]).tolist()


def test_leaks_are_found_and_clean_documents_stay(spark):
    rng = np.random.default_rng(5)
    line = lambda n: " ".join(rng.choice(WORDS, n))
    items = [line(30) + ". " + line(8) for _ in range(5)]
    changed = items[1].split()
    changed[4], changed[11] = "other", "words"
    texts = [line(300) + " " + items[0].upper() + " " + line(200), line(90) + " " + " ".join(changed), *(line(400) for _ in range(30)), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "...")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks(docs, benchmark).collect()} == {(0, 0), (1, 1)}
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == set(range(2, len(texts)))


def test_leaks_of_rare_words_are_found_in_a_large_corpus(spark):
    items = [" ".join(f"rare{i}n{j}" for j in range(20)) for i in range(20)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    plain = spark.range(100, 20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("plain text number "), "id").alias("text"))
    docs = plain.unionAll(spark.createDataFrame(list(enumerate(items)), plain.schema))
    assert {(r.doc_id, r.item_id) for r in leaks(docs, benchmark).collect()} == {(i, i) for i in range(20)}


@pytest.mark.parametrize("length", [5, 8, 15])
def test_short_items_are_found_in_long_texts(spark, length):
    rng = np.random.default_rng(length)
    line = lambda n: " ".join(rng.choice(WORDS, n, replace=False))
    items = [line(length) for _ in range(40)]
    docs = spark.createDataFrame([(i, f"{line(150 + i)} {item} {line(150)}") for i, item in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(i, i) for i in range(40)} <= {(r.doc_id, r.item_id) for r in leaks(docs, benchmark).collect()}


def test_held_out_languages_and_toxicity(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    labels = spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet"))
    held_out = F.col("doc_id") % 3 == 0
    models = language.learn(docs.where(~held_out))
    rows = language.identify(docs.where(held_out & F.col("lang").isNotNull()), models, carry=["doc_id", "lang"]).toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.95 and rows["rejected"].mean() < 0.02
    scores = toxicity.learn(docs, labels.where(~held_out)).score(docs).join(labels.where(held_out), "doc_id").toPandas()
    assert scores["score"].between(0, 1).all()
    assert scores["score"][scores["toxic"] == 1].mean() > 2 * scores["score"][scores["toxic"] == 0].mean()


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_texts_in_a_language_never_learnt_are_rejected(spark, data_root, unknown):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).where("lang IS NOT NULL")
    held_out = F.col("doc_id") % 3 == 0
    models = language.learn(docs.where(~held_out & (F.col("lang") != unknown)))
    rows = language.identify(docs.where(held_out), models, carry=["lang"]).toPandas()
    foreign = rows["lang"] == unknown
    assert rows["rejected"][foreign].mean() > 0.9 and rows["rejected"][~foreign].mean() <= 0.02


def test_odd_texts_do_not_move_the_limits(spark):
    """The noise is made up for the test."""
    rng = np.random.default_rng(6)
    noise = lambda: "".join(rng.choice(list("qxzjkvw"), 200))
    plain = lambda: " ".join(rng.choice(["river", "stone", "bridge", "morning", "garden", "letter"], 40))
    rows = [(i, noise() if i % 10 == 0 else plain(), "en") for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, "12 34", "en"), (301, None, "en"), (302, plain(), None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language.drop_unidentified(docs).collect()}
    assert {i for i, text, _ in rows if i % 10} | {302} <= kept and not {300, 301} & kept


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.where("false")
    file = tokenizer_file("word_bpe_49k.json")
    packing.write_token_blocks(none, str(tmp_path / "none"), file)
    results = [assign_shards(none, 3), mix(none), near_duplicates(none), drop_near_duplicates(none), token_counts(none, file, 5),
               near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")), language.drop_unidentified(none),
               packing.document_tokens(packing.read_token_blocks(spark, str(tmp_path / "none"))),
               leaks(none, docs.select(F.col("doc_id").alias("item_id"), "text")), leaks(docs, docs.where("false").withColumnRenamed("doc_id", "item_id")),
               toxicity.learn(none, spark.createDataFrame([], "doc_id long, toxic int")).score(none)]
    assert [r.count() for r in results] == [0] * len(results)
