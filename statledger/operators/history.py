"""What the store held at any time, and when a player's sections stopped being supported.

Both histories follow the replay of all landings in run order (see
``statledger.plans.sync.apply_landings``) without applying them one by one: a
player's landings are put in order by a window, so the work is one pass over the
parsed documents however many landings there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statledger.functions.documents import each_section, section_state
from statledger.model import COUNTER_TYPE, SECTION_PREFIX
from statledger.operators.landing import section_counters
from statledger.operators.merge import COUNTER_KEY

_SECTION = ("uuid", "section")


def counter_history(counters: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every value each counter ever had, with the period in which the store held it.

    ``counters`` is the store before the first landing, ``accepted`` the accepted copies of
    all landings (snapshot_ts, uuid, entries).  A period ends when a landing that touches the
    section changes the value or lacks the key; writing the same value again prolongs it, and
    NULL equals only NULL.  ``valid_from`` is NULL for values stored before the first landing
    and ``valid_to`` is NULL for those still held.  Landings older than a section's stored rows
    don't touch it.  ``version`` numbers the periods of a key from 1.

    Sections travel whole until their landings are in order, so what is shuffled are the
    documents' sections and not single counters, and one shuffle serves both windows.
    """
    stored = (counters.groupBy(*_SECTION)
              .agg(F.collect_list(F.struct("stat_key", F.col("stat_value").cast(COUNTER_TYPE).alias("stat_value"))).alias("held"),
                   F.max("updated_at").alias("stored_at"))
              .withColumn("at", F.lit(None).cast("timestamp_ntz")))

    landed = section_counters(accepted).select(*_SECTION, "held", F.lit(None).cast("timestamp_ntz").alias("stored_at"),
                                               F.col("snapshot_ts").alias("at"))
    section = Window.partitionBy(*_SECTION)
    in_order = section.orderBy(F.asc_nulls_first("at"))
    touches = (stored.unionByName(landed)
               .withColumn("stored_at", F.max("stored_at").over(section))
               .where("at IS NULL OR stored_at IS NULL OR at >= stored_at")
               .withColumn("until", F.lead("at").over(in_order)))

    key = Window.partitionBy(*COUNTER_KEY).orderBy(F.asc_nulls_first("at"))
    same = (F.lag("until").over(key) == F.col("at")) & F.lag("stat_value").over(key).eqNullSafe(F.col("stat_value"))
    values = (touches.select(*_SECTION, "at", "until", F.inline("held"))
              .withColumn("begins", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
              .withColumn("version", F.sum("begins").over(key).cast("int")))
    # Rows of a period share all but the times, so the last row of each closes it.
    last = F.lead("version").over(key).isNull() | (F.lead("version").over(key) != F.col("version"))
    began = F.max(F.when(F.col("begins") == 1, F.col("at"))).over(key)
    return (values.withColumns({"valid_from": began, "last": last}).where("last")
            .select(*COUNTER_KEY, "version", "stat_value", "valid_from", F.col("until").alias("valid_to")))


def counters_as_of(history: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The counters that the store held right after the landing at ``as_of`` (default: now), for any counter report.

    ``updated_at`` is the time since which the value is held (NULL: since before the first landing).
    """
    held = F.col("valid_to").isNull()
    if as_of is not None:
        held = (held | (F.col("valid_to") > as_of)) & (F.col("valid_from").isNull() | (F.col("valid_from") <= as_of))
    return history.where(held).select(*COUNTER_KEY, "stat_value", F.col("valid_from").alias("updated_at"))


def section_support(accepted: DataFrame) -> DataFrame:
    """Per accepted copy and section: snapshot_ts, uuid, section, its number of counters ``n``, and ``state`` if there are none.

    ``accepted`` has snapshot_ts, uuid and the columns of ``read_copies``; ``state`` says why a section
    gives no counters (absent, empty, not_object or invalid).  Those of plain documents are only counted.
    """
    def own(section: Column) -> Column:
        plain = F.try_element_at("plain", F.concat(F.lit(SECTION_PREFIX), section))
        converted = F.size(F.filter("converted", lambda e: (e["section"] == section) & (e["kind"] == "int")))
        is_plain = F.col("plain").isNotNull()
        n = F.when(~is_plain, converted).when(plain.isNotNull(), F.size(plain)).otherwise(0)
        state = (F.when(~is_plain, F.when(converted == 0, section_state(F.col("_stats"), section)))
                 .when(plain.isNull(), "absent").when(F.size(plain) == 0, "empty"))
        return F.struct(section.alias("section"), n.alias("n"), state.alias("state"))

    return accepted.select("snapshot_ts", "uuid", F.inline(each_section(own)))


def vanished_sections(counters: DataFrame, support: DataFrame) -> DataFrame:
    """Each time that a player's section stopped being supported by their file, leaving its counters in the store.

    ``support`` comes from ``section_support`` over all landings, ``counters`` is the store before
    the first.  Columns: uuid, section, snapshot_ts, the ``state`` that ended the support, the
    number and age of the rows left behind (``row_count``, ``last_updated``) and ``resumed_ts``, the
    next landing with counters for the section (NULL if there is none).
    """
    stored = (counters.groupBy(*_SECTION)
              .agg(F.count(F.lit(1)).alias("n"), F.max("updated_at").alias("written_at"))
              .withColumns({"snapshot_ts": F.lit(None).cast("timestamp_ntz"), "state": F.lit(None).cast("string")}))
    order = Window.partitionBy(*_SECTION).orderBy(F.asc_nulls_first("snapshot_ts"))
    later = Window.partitionBy(*_SECTION).orderBy(F.desc_nulls_last("snapshot_ts")).rowsBetween(Window.unboundedPreceding, -1)
    supported = F.when(F.col("state").isNull(), F.col("snapshot_ts"))
    return (stored.unionByName(support.withColumn("written_at", F.col("snapshot_ts")))
            .withColumns({"row_count": F.lag("n").over(order).cast("bigint"), "last_updated": F.lag("written_at").over(order),
                          "resumed_ts": F.min(supported).over(later)})
            # Only a supported section has rows of its own, so a count means support just before.
            .where("state IS NOT NULL AND row_count > 0")
            .select(*_SECTION, "snapshot_ts", "state", "row_count", "last_updated", "resumed_ts"))
