"""Deliver the state to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statledger.model import SECTIONS
from statledger.plans.store import State

# Default table names: the registry, the raw documents and one counter table per section.
DEFAULT_TABLES = {"players": "players", "raw": "player_stats",
                  **{s: f"player_stats_{s}" for s in SECTIONS}}


def export_jdbc(state: State, url: str, properties: dict, table_names: dict | None = None,
                mode: str = "append") -> DataFrame:
    """Write players first, then raw documents, then the nine section tables.

    Each write is one distributed job over the already merged state; the tables
    are not written in one transaction.  Returns one row per table written with
    its row count.
    """
    names = {**DEFAULT_TABLES, **(table_names or {})}
    spark = state.players.sparkSession
    targets = [(names["players"], state.players), (names["raw"], state.documents)]
    targets += [(names[s], state.counters.where(F.col("section") == s).drop("section")) for s in SECTIONS]
    written = []
    for table, df in targets:
        df.write.jdbc(url, table, mode=mode, properties=properties)
        written.append((table, df.count()))
    return spark.createDataFrame(written, "table_name string, row_count bigint")
