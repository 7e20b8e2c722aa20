"""From raw documents to sharded training data, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statledger.llm.language import drop_unidentified
from statledger.llm.leaks import drop_leaks
from statledger.llm.mixing import take_mix
from statledger.llm.sharding import assign_shards
from statledger.llm.simhash import drop_near_duplicates
from statledger.llm.tables import keep, read_documents


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels."""
    return drop_unidentified(docs)


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, words=3, radius=3)


def unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_documents(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return take_mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard of 24 and their place in it."""
    return assign_shards(docs, 24)


STAGES = [("language", identified), ("near_duplicates", distinct), ("benchmark", unleaked), ("mixture", mixed), ("shards", sharded)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each works on what the one before it wrote."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name)
    return docs
