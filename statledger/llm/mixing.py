"""Mix sources to target weights with nested histograms of a hash threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statledger.llm.tables import free_name, keep

#: Each level of the histogram splits the hash range into 2**12 buckets.
LEVEL_BITS = 12
LEVELS = 3


def count_words(text: Column) -> Column:
    """Words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Per source its size and target; ``sizes`` has one row per source.

    Sources take the weights in turn, by code point with NULL last.  All targets add up
    to the total size.  The final share of every source is min(most * size, rate *
    weight) with one common rate, which is where resharing the excess of capped sources
    again and again ends.  Sorted by the rate at which each source meets its cap, the
    sources before the common rate are the capped ones.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    by_rate = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_rate.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_rate.rowsBetween(0, Window.unboundedFollowing))
    # The first source that the rate of the still open ones doesn't fill sets the common rate.
    rated = (sizes.withColumn("weight", weight).withColumn("full_at", cap / F.col("weight"))
             .withColumn("open_rate", left / open_weight))
    rate = F.min(F.when(F.col("open_rate") < F.col("full_at"), F.struct("full_at", "open_rate"))).over(everything)
    return rated.withColumn("rate", rate["open_rate"]).select(
        "source", "source_size",
        F.least(cap, F.coalesce(F.col("rate") * F.col("weight"), cap)).alias("target"))


def mix_limits(sized: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """One row per source: its size, target, whole passes and hash threshold.

    ``sized`` has source, size and mark (the document's hash).  Sums by source and hash
    bucket show in which bucket the budget runs out; only that bucket is split again,
    level by level, so no rows are sorted.  At the last level the threshold lies on the
    side that comes nearer to the budget.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + F.lit(1e-9)))
    cut = keep(source_targets(sizes, weights, most)
               .withColumn("passes", F.coalesce(passes, F.lit(0)).cast("int"))
               .select("source", "source_size", "target", "passes",
                       (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"),
                       F.lit(0).cast("long").alias("threshold")), "mix-level")
    for level in range(1, LEVELS + 1):
        shift = 64 - LEVEL_BITS * level
        inside = F.shiftrightunsigned("mark", shift + LEVEL_BITS) if level > 1 else F.lit(0).cast("long")
        bounds = cut.select(F.col("source").alias("of"), "threshold")
        summed = (sized.join(bounds, F.col("source").eqNullSafe(F.col("of")) & (inside == F.col("threshold")))
                  .groupBy("of", F.shiftrightunsigned("mark", shift).alias("bucket"))
                  .agg(F.sum("size").alias("words"))
                  .withColumn("upto", F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))))
        over = F.min(F.when(F.col("upto") > F.col("budget"), F.struct("bucket", "upto", "words")))
        found = (cut.join(summed, F.col("source").eqNullSafe(F.col("of")), "left")
                 .groupBy("source", "source_size", "target", "passes", "budget", "threshold").agg(over.alias("over")))
        all_of_it = (F.col("threshold") + 1) * F.lit(1 << LEVEL_BITS)
        rest = F.col("budget") - F.coalesce(F.col("over.upto") - F.col("over.words"), F.lit(0))
        step = (F.col("over.upto") - F.col("budget") < rest).cast("long") if level == LEVELS else F.lit(0)
        cut = keep(found.select("source", "source_size", "target", "passes", rest.alias("budget"),
                                F.coalesce(F.col("over.bucket") + step, all_of_it).alias("threshold")), "mix-level")
    return cut.drop("budget")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 3.0,
        key: str = "doc_id") -> DataFrame:
    """``docs`` with a struct ``mix``: size, source_size, target and copies (how often it is taken).

    Each source is taken whole as often as its target allows, then once more for the
    documents whose hash lies under the source's threshold, so equal input gives an
    equal mix.  Documents with one key share a hash and are taken together.  NULL text
    has size 0; a NULL source is a source of its own; a column already named ``mix`` is
    replaced.
    """
    docs = docs.drop(*(c for c in docs.columns if c.lower() == "mix"))
    mark = F.xxhash64(F.col(key), F.lit("mix"))
    sized = keep(docs.select("source", count_words(F.col("text")).alias("size"), mark.alias("mark")), "mix-sizes")
    limits = mix_limits(sized, weights, most).select(F.struct("*").alias("limit"))
    extra = F.shiftrightunsigned(mark, 64 - LEVEL_BITS * LEVELS) < F.col("limit.threshold")
    copies = F.least(F.col("limit.passes") + extra.cast("int"), F.lit(int(most)))
    joined = docs.join(limits, docs["source"].eqNullSafe(F.col("limit.source")))
    return joined.select(*(docs[c] for c in docs.columns), F.struct(
        count_words(docs["text"]).alias("size"), F.col("limit.source_size").alias("source_size"),
        F.col("limit.target").alias("target"), copies.alias("copies")).alias("mix"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 3.0,
             key: str = "doc_id") -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, with their own columns."""
    own = {c: free_name(docs, c) for c in docs.columns if c.lower() == "mix"}
    taken = mix(docs.withColumnsRenamed(own), weights, most, key)
    again = free_name(taken, "again")
    return taken.withColumn(again, F.explode(F.sequence(F.lit(0), F.col("mix.copies")))).where(
        F.col(again) > 0).select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))
