"""Column expressions shared by every job: tokens, text keys, place parsing and UTC calendar.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters, digits and underscore in the lower-cased text.
# Lower-casing first follows Unicode rules (so the Kelvin sign becomes "k"); every other
# character, including accented letters and apostrophes, separates tokens.
TOKEN_PATTERN = "[a-z0-9_]+"

# Characters up to U+0020 count as blank (space, tab, newline and the other control codes).
VISIBLE_CHAR = "[^\\x00-\\x20]"


def tokens(text: Column | str) -> Column:
    """Ordered token occurrences of ``text``; null text gives null, empty text gives []."""
    return F.regexp_extract_all(F.lower(F.col(text) if isinstance(text, str) else text),
                                F.lit(TOKEN_PATTERN), 0)


def text_key(text: Column | str) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of ``text``; together they identify a distinct text.

    Joining on 128 bits instead of the text keeps long texts out of join and group keys.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.xxhash64(col), F.xxhash64(F.lit("textpulse"), col)


def has_visible_char(col: Column) -> Column:
    """True when ``col`` holds at least one character above U+0020."""
    return col.rlike(VISIBLE_CHAR)


def distinct_sorted(arr: Column) -> Column:
    """Distinct non-null elements, sorted by code point (UTF-8 byte order)."""
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def city_state(place_type: Column, name: Column, full_name: Column) -> tuple[Column, Column]:
    """City and state code from a place; both are '' unless the place is a "City, ST" city.

    A trailing run of commas is removed, then the full name is split at each comma with the
    white space around it. Exactly two parts, the first equal to the place name, and type
    ``city`` give (first part, second part). Null inputs count as ''.
    """
    full = F.regexp_replace(F.coalesce(full_name, F.lit("")), "\\s*,[\\s,]*\\z", "")
    parts = F.split(full, "\\s*,\\s*", -1)
    ok = ((F.size(parts) == 2)
          & (F.get(parts, 0) == F.coalesce(name, F.lit("")))
          & (F.coalesce(place_type, F.lit("")) == "city"))
    city = F.when(ok, F.get(parts, 0)).otherwise(F.lit(""))
    state = F.when(ok, F.get(parts, 1)).otherwise(F.lit(""))
    return city, state


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, at microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_timestamp(text: Column) -> Column:
    """An ISO 8601 date or time, with any offset; without one it is in UTC, and a plain date is
    its start. Unreadable text gives null."""
    text = F.trim(text)
    whole = (F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.concat(text, F.lit("T00:00:00Z")))
             .when(text.rlike("[Tt ][0-9:.]+$"), F.concat(text, F.lit("Z"))).otherwise(text))
    return F.coalesce(F.try_to_timestamp(whole, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")),
                      whole.try_cast("timestamp"))


def with_json_value(df: DataFrame, json: str, name: str) -> DataFrame:
    """``df`` plus the parsed JSON text of column ``json`` as variant column ``name``; null
    unless the text is one whole JSON value.

    The parser stops after the first value. So the text is parsed as the first element of an
    array that ends in the text's length: anything behind the value breaks that form."""
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(json), F.lit(","), F.length(json),
                                     F.lit("]")))
    parsed = with_value_once(df, pair, "_pair")
    whole = ((F.try_variant_get("_pair", "$[1]", "bigint") == F.length(json))
             & F.try_variant_get("_pair", "$[2]", "variant").isNull())
    value = F.when(whole, F.try_variant_get("_pair", "$[0]", "variant"))
    return with_value_once(parsed, value, name).drop("_pair")


def with_value_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` plus column ``name`` holding ``value``, computed once per row.

    The optimizer substitutes a projected column into every expression and filter that reads
    it, so a parse (``from_xml``, ``try_parse_json``) read by many checks would run once per
    check. The output of a generator is not substituted: exploding a one-element array yields
    the same rows with the value computed a single time, and later filters stay above it."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))
