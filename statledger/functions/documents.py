"""Column expressions that parse stat documents and name caches on the JVM.

Everything here is a built-in Spark expression (variant parsing, higher-order
functions, regular expressions), so it runs inside whole-stage code generation
with no Python in the data path.  The rules follow a strict JSON reader:

* a text is usable only when it is exactly one JSON value: no byte-order mark,
  no trailing text, nothing cut short;
* ``NaN``, ``Infinity`` and ``-Infinity`` are recognised as numbers but make the
  document unusable;
* a repeated object key keeps its last value (see ``statledger.session.prepare``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from statledger.model import MAX_COUNTER, MAX_ID_LENGTH, MAX_KEY_LENGTH, SECTION_PREFIX, SECTIONS

# A sentinel element appended after the text inside an array wrapper.  The
# variant parser ignores text after the first complete value, so a text with
# trailing garbage (or several values) closes the wrapper early and the sentinel
# is then not the wrapper's second and last element.
_SENTINEL = "\u0000end-of-document"
_SENTINEL_JSON = '"\\u0000end-of-document"'

# A JSON string literal (possessive quantifiers keep long strings from backtracking).
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# The non-finite number literals a lenient JSON reader accepts.
_NON_FINITE = r"(?<![\w.-])NaN(?![\w])|(?<![\w.])-?Infinity(?![\w])"
# A counter written as a string: optional spaces, optional sign, ASCII digits
# with single underscores between digits, optional spaces.
_INTEGER_STRING = r"^\s*[+-]?[0-9]+(?:_[0-9]+)*\s*$"

# What the game writes when nothing is odd: known sections, whole numbers of up to 18 digits, no escapes.
# Possessive quantifiers match documents of any size without backtracking or recursion.
_NUMBER = "(?:0|[1-9][0-9]{0,17}+)"
_NEXT = r'(?:,(?=")|(?=\}))'
_COUNTER = rf'"[^"\\\x00-\x1f]{{0,{MAX_KEY_LENGTH}}}+":{_NUMBER}{_NEXT}'
_PLAIN = (rf'^\{{"stats":\{{(?:"{SECTION_PREFIX}(?:{"|".join(SECTIONS)})":\{{(?:{_COUNTER})*+\}}{_NEXT})*+\}}'
          rf'(?:,"DataVersion":{_NUMBER})?+\}}\z')


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n," + _SENTINEL_JSON + "]")))


def _single_value(wrapped: Column) -> Column:
    return (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL))
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
    )


def wrap_text(text: Column) -> Column:
    """Parse ``text`` inside an array wrapper with a sentinel; see ``unwrap_value``."""
    return _wrapped(text)


def unwrap_value(wrapped: Column) -> Column:
    """The JSON value of a wrapped text, or NULL unless the text was exactly one value."""
    return F.when(_single_value(wrapped), F.variant_get(wrapped, "$[0]", "variant"))


def parse_strict(text: Column) -> Column:
    """The JSON value of ``text`` as a variant, or NULL unless it is exactly one value.

    The parse appears twice in this expression; where a text is large or used
    many times, parse once with ``wrap_text`` into a column and apply
    ``unwrap_value`` to it.
    """
    return unwrap_value(_wrapped(text))


def has_non_finite_number(text: Column) -> Column:
    """True when ``text`` is one JSON value only if NaN/Infinity count as numbers."""
    blanked = F.regexp_replace(text, _JSON_STRING, '""')
    finite = F.regexp_replace(blanked, _NON_FINITE, "0")
    return blanked.rlike(_NON_FINITE) & _single_value(_wrapped(finite))


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def plain_stats(text: Column) -> Column:
    """The ``stats`` object of a plain document as map<string, map<string, bigint>>; NULL for all others.

    Most documents hold nothing but known sections of whole numbers within the store's limits.
    They need no conversion of single values, which takes many times longer.
    """
    return F.when(text.rlike(_PLAIN), F.from_json(text, "stats map<string,map<string,bigint>>")["stats"])


def repeats_a_key(stats: Column) -> Column:
    """True when a key comes twice in a section of ``plain_stats``, or a section in them."""
    def repeats(m: Column) -> Column:
        return F.size(F.array_distinct(F.map_keys(m))) < F.size(m)

    return repeats(stats) | F.exists(F.map_values(stats), repeats)


def plain_entries(stats: Column) -> Column:
    """The counters of ``plain_stats`` in the form of ``converted_entries``."""
    def entries(section: Column) -> Column:
        name = F.substring(section["key"], len(SECTION_PREFIX) + 1, MAX_KEY_LENGTH)
        return F.transform(F.map_entries(section["value"]),
                           lambda e: F.struct(name.alias("section"), e["key"].alias("stat_key"), F.lit("int").alias("kind"),
                                              e["value"].cast("decimal(38,0)").alias("value")))

    return F.flatten(F.transform(F.map_entries(stats), entries))


def stats_map(doc: Column) -> Column:
    """The ``stats`` object of a document as map<string, variant> (NULL if absent or not an object)."""
    return F.try_variant_get(doc, "$.stats", "map<string,variant>")


def section_value(stats: Column, section: Column) -> Column:
    """The raw variant at ``"minecraft:<section>"`` of a stats map; NULL when absent."""
    return F.try_element_at(stats, F.concat(F.lit(SECTION_PREFIX), section))


def each_section(of: Callable[[Column], Column]) -> Column:
    """An array with ``of(section)`` for each of the nine sections, from one expression for all of them."""
    return F.transform(F.lit(list(SECTIONS)), of)


def section_entries(stats: Column, section: Column) -> Column:
    """The section's entries as map<string, variant>; NULL when absent or not an object."""
    return F.try_variant_get(section_value(stats, section), "$", "map<string,variant>")


_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _typed(e: Column) -> Column:
    """Step 1: the value's variant type, decoded once."""
    t = F.schema_of_variant(e["value"])
    return F.struct(e["section"].alias("section"), e["key"].alias("key"), e["value"].alias("value"), t.alias("t"),
                    (t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")).alias("is_number"))


def _extracted(x: Column) -> Column:
    """Step 2: the typed payload, read only for the type it has."""
    return F.struct(
        x["section"].alias("section"), x["key"].alias("key"), x["t"].alias("t"), x["is_number"].alias("is_number"),
        F.when(x["is_number"], F.try_variant_get(x["value"], "$", "decimal(38,18)")).alias("number"),
        F.when(x["t"] == "STRING", F.try_variant_get(x["value"], "$", "string")).alias("text"),
        F.when(x["t"] == "BOOLEAN", F.try_variant_get(x["value"], "$", "boolean")).alias("flag"))


def _read_text(y: Column) -> Column:
    """Step 3: integer strings read once (sign, spaces and underscores allowed)."""
    is_int_text = y["text"].rlike(_INTEGER_STRING)
    return F.struct(
        y["section"].alias("section"), y["key"].alias("key"), y["t"].alias("t"), y["is_number"].alias("is_number"),
        y["number"].alias("number"), y["flag"].alias("flag"),
        is_int_text.alias("is_int_text"),
        F.when(is_int_text, F.regexp_replace(y["text"], r"[\s_]", "").try_cast("decimal(38,0)")).alias("text_value"))


def _decided(z: Column) -> Column:
    """Step 4: the entry's kind and integer value (see ``convert_entries``)."""
    t, number = z["t"], z["number"]
    kind = (
        F.when(z["is_number"], F.when(number.isNull(), "overflow").otherwise("int"))
        .when(t == "BOOLEAN", "int")
        .when(t == "STRING",
              F.when(z["is_int_text"], F.when(z["text_value"].isNull(), "overflow").otherwise("int"))
              .otherwise("string"))
        .when(t == "VOID", "null")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("object")
    )
    truncated = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number)).cast("decimal(38,0)")
    value = (
        F.when(z["is_number"], truncated)
        .when(t == "BOOLEAN", F.when(z["flag"], 1).otherwise(0).cast("decimal(38,0)"))
        .when(t == "STRING", z["text_value"])
    )
    return F.struct(z["section"].alias("section"), z["key"].alias("stat_key"), kind.alias("kind"), value.alias("value"))


def convert_entries(entries: Column) -> Column:
    """Convert an array of (section, key, variant value) entries.

    Each element becomes ``struct(section, stat_key, kind, value)``: ``kind`` is
    ``int`` when the value converts (``value`` holds the integer, which may still
    be out of the store's range), ``overflow`` when it converts to an integer too
    large to represent, or ``string``, ``null``, ``array``, ``object`` for values
    that are dropped.  Integers are kept, other numbers truncated toward zero,
    booleans become 1 and 0, and integer strings are read with their sign, spaces
    and underscores.  The conversion runs in steps so that each variant value is
    decoded once (lambda bodies get no common-subexpression elimination).
    """
    return F.transform(F.transform(F.transform(F.transform(entries, _typed), _extracted), _read_text), _decided)


def counter_value(v: Column) -> Column:
    """Convert one variant counter value to ``struct(kind, value)`` (see ``convert_entries``)."""
    one = F.array(F.struct(F.lit("").alias("section"), F.lit("").alias("key"), v.alias("value")))
    converted = F.element_at(convert_entries(one), 1)
    return F.struct(converted["kind"].alias("kind"), converted["value"].alias("value"))


def converted_entries(stats: Column) -> Column:
    """All entries of the nine known sections of a stats map, converted, as one array.

    Each element is ``struct(section, stat_key, kind, value)`` with the section
    name without its prefix.  Sections that are absent or not objects add nothing.
    """
    def entries(section: Column) -> Column:
        return F.transform(F.map_entries(section_entries(stats, section)),
                           lambda e: F.struct(section.alias("section"), e["key"].alias("key"), e["value"].alias("value")))

    # The array of a missing section is NULL and is left out before flattening.
    return convert_entries(F.flatten(F.filter(each_section(entries), lambda a: a.isNotNull())))


def entry_breaks_limits(e: Column) -> Column:
    """A kept entry (converted to an integer) outside the store's declared limits."""
    kept = e["kind"].isin("int", "overflow")
    return kept & (
        (e["kind"] == "overflow")
        | (e["value"] < 0)
        | (e["value"] > F.lit(str(MAX_COUNTER)).cast("decimal(38,0)"))
        | (F.length(e["stat_key"]) > MAX_KEY_LENGTH)
    )


def reject_reason(text: Column, doc: Column, uuid: Column, entries: Column,
                  non_finite: Column | None = None) -> Column:
    """The first reason a stat-file copy cannot be used, or NULL when it is accepted.

    ``doc`` must be ``parse_strict(text)`` and ``entries`` the converted entries of
    its stats.  ``non_finite`` may carry ``has_non_finite_number(text)`` computed
    earlier, so that ``text`` itself is only needed for its NULL test.
    """
    stats_field = F.variant_get(doc, "$.stats", "variant")
    bad_number = has_non_finite_number(text) if non_finite is None else non_finite
    return (
        F.when(text.isNull(), "unreadable")
        .when(doc.isNull(), F.when(bad_number, "bad_number").otherwise("not_json"))
        .when(~_is_object(doc), "not_object")
        .when(stats_field.isNotNull() & ~_is_object(stats_field), "bad_stats")
        .when((F.length(uuid) > MAX_ID_LENGTH) | F.exists(entries, entry_breaks_limits), "limits")
    )


def section_state(stats: Column, section: Column) -> Column:
    """Why a section of a stats map yields no counters: absent, empty, not_object or invalid.

    NULL when the section yields at least one counter.
    """
    raw = section_value(stats, section)
    entries = section_entries(stats, section)
    return (
        F.when(raw.isNull(), "absent")
        .when(entries.isNull(), "not_object")
        .when(F.size(entries) == 0, "empty")
        .when(~F.exists(F.map_values(entries), lambda v: counter_value(v)["kind"] == "int"), "invalid")
    )


def is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def is_null_json(v: Column) -> Column:
    return F.schema_of_variant(v) == "VOID"
