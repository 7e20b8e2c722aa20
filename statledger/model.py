"""Data model: table schemas, the fixed section list and the store's limits.

A stat document holds cumulative per-player game counters shaped
``{"stats": {"minecraft:<section>": {"<stat_key>": <count>}}}``.  The store keeps
three tables: the player registry, the latest raw document per player and one
long counter table with a ``section`` column (instead of one table per section).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine counter sections, in the order the game writes them.  In documents
# each name carries the "minecraft:" namespace prefix; tables store it bare.
SECTIONS = ("used", "mined", "broken", "custom", "killed", "crafted", "dropped", "killed_by", "picked_up")
SECTION_PREFIX = "minecraft:"

# Counter keys that carry meaning in the reports.
DIAMOND_ORE_KEY = "minecraft:diamond_ore"
PLAY_TIME_KEY = "minecraft:play_time"
TICKS_PER_HOUR = 72000  # play time is counted in game ticks, 20 per second

# Declared column limits of the store: id and name lengths, key length and
# the unsigned 64-bit range of a counter value.
MAX_ID_LENGTH = 36
MAX_NAME_LENGTH = 32
MAX_KEY_LENGTH = 96
MAX_COUNTER = 18446744073709551615

# Activity buckets of the player summary: seen within 7, 30 or 90 days.
ACTIVE_DAYS = 7
RECENT_DAYS = 30
INACTIVE_DAYS = 90

# Landings arrive on a fixed schedule; a copy later than one period missed a run.
RUN_INTERVAL_HOURS = 6

COUNTER_TYPE = T.DecimalType(20, 0)
TOTAL_TYPE = T.DecimalType(30, 0)

STAT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
])

NAME_CACHES_SCHEMA = T.StructType([
    T.StructField("cache_id", T.LongType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
])

PLAYERS_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("first_seen", T.TimestampNTZType()),
    T.StructField("last_seen", T.TimestampNTZType()),
])

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("stats_json", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

COUNTERS_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("stat_key", T.StringType()),
    T.StructField("stat_value", COUNTER_TYPE),
    T.StructField("updated_at", T.TimestampNTZType()),
])

# Table name -> declared schema, for every table the library reads.
TABLE_SCHEMAS = {
    "stat_files": STAT_FILES_SCHEMA,
    "name_caches": NAME_CACHES_SCHEMA,
    "player_registry": PLAYERS_SCHEMA,
    "stored_documents": DOCUMENTS_SCHEMA,
    "stored_counters": COUNTERS_SCHEMA,
}

# Primary key of each state table.
STATE_KEYS = {
    "player_registry": ("uuid",),
    "stored_documents": ("uuid",),
    "stored_counters": ("uuid", "section", "stat_key"),
}
