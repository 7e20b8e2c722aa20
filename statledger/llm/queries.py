"""Corpus jobs over the tables of a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statledger.llm import toxicity
from statledger.llm.alignment import align_tokens, rate_links
from statledger.llm.embeddings import near_vectors
from statledger.llm.language import identify, learn
from statledger.llm.leaks import leaks
from statledger.llm.mixing import mix
from statledger.llm.packing import document_tokens, read_token_blocks, write_token_blocks
from statledger.llm.quality import judge_quality
from statledger.llm.sharding import assign_shards
from statledger.llm.simhash import near_duplicates
from statledger.llm.tables import keep, read_documents
from statledger.llm.token_counts import token_counts
from statledger.session import scratch_path


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24 and its place there; shards differ by one row at most."""
    docs = read_documents(spark, data_dir)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    checked = docs.select("doc_id", size.alias("size"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    return assign_shards(checked, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    mixed = mix(read_documents(spark, data_dir).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies", "source")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its near-duplicate group."""
    found = near_duplicates(read_documents(spark, data_dir), words=3, radius=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of neighbours at cosine 0.95 or more, and its group's smallest id."""
    return near_vectors(read_documents(spark, data_dir, "embeddings"), threshold=0.95)


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as packed blocks and return what is read back per document."""
    path = scratch_path(spark, "token-blocks")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_blocks(read_documents(spark, data_dir), path, tokenizer, end_id=1)
    return document_tokens(read_token_blocks(spark, path))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's exact number of tokens, and how much of it fits into 1024, from the counts at every prefix."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(read_documents(spark, data_dir), tokenizer, budget=1024, with_prefixes=True)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "fit_bytes")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; one document in four is held out from learning."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = learn(docs.where(~held_out))
    return identify(docs, models).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred",
                                         "score", "cross_entropy", "rejected")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; one labelled document in three is held out from learning."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.learn(docs, read_documents(spark, data_dir, "labels").where(~held_out))
    return model.score(docs).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                    (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    return leaks(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark")).drop("text_mark")


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies stand for each other in every document, and how common its token pairs are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rated = rate_links(keep(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counted faults, and whether its characters and words are like those of its language."""
    judged = judge_quality(read_documents(spark, data_dir).select("doc_id", "lang", "text"))
    return judged.select("doc_id", "quality.*")
