"""Column expressions: feed-time parsing, number coercion, JSON and labels.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent, surrounding spaces allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# Feed report time, day first: d/M/yyyy H:m:s with one- or two-digit fields.
FEED_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"

# Observation time of day, H:m.
HOUR_MINUTE_PATTERN = r"^(\d{1,2}):(\d{1,2})\z"


def ntz(value: dt.datetime) -> Column:
    """A wall-clock time literal of type timestamp_ntz, independent of the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col) -> Column:
    """NaN becomes null; other values pass."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def decimal_text(col) -> Column:
    """True when the text reads as a decimal number (no NaN, no suffix letters)."""
    return _c(col).rlike(DECIMAL_PATTERN)


def read_decimal(col) -> Column:
    """The text as a double when it reads as a decimal number, else null."""
    c = _c(col)
    return F.when(decimal_text(c), F.trim(c).try_cast("double"))


def number_or_zero(col) -> Column:
    """A price-like value: a decimal number, NaN for the text 'NaN', else 0.0."""
    c = _c(col)
    return (F.when(decimal_text(c), F.trim(c).try_cast("double"))
            .when(c == F.lit("NaN"), F.lit(float("nan")))
            .otherwise(F.lit(0.0)))


def day_first_time(col) -> Column:
    """Parse feed time text d/M/yyyy H:m:s into a timestamp_ntz; null if not a real time."""
    c = _c(col)
    part = [F.regexp_extract(c, FEED_TIME_PATTERN, i).try_cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, second = part
    return F.when(c.rlike(FEED_TIME_PATTERN) & (second < 60),
                  F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def feed_time_text(col) -> Column:
    """Format a timestamp as the feed writes it: dd/MM/yyyy HH:mm:ss."""
    return F.date_format(_c(col), "dd/MM/yyyy HH:mm:ss")


def iso_date(col) -> Column:
    """Observation date text read as yyyy-MM-dd; other forms give null."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


def time_hour(col) -> Column:
    """The hour (0 to 23) of observation time text read as H:m; null if not a real time."""
    c = _c(col)
    hour = F.regexp_extract(c, HOUR_MINUTE_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(c, HOUR_MINUTE_PATTERN, 2).try_cast("int")
    ok = c.rlike(HOUR_MINUTE_PATTERN) & hour.between(0, 23) & minute.between(0, 59)
    return F.when(ok, hour)


# Spark reads single quotes and bare NaN as JSON unless told not to.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _one_json_value(col) -> Column:
    """Whether the text is one JSON value, with nothing after it.

    As the count ends with the array, a text that closes it itself is told by a
    second value after it, which is then no longer counted.
    """
    return ((F.json_array_length(F.concat(F.lit("["), _c(col), F.lit("]"))) == 1)
            & (F.json_array_length(F.concat(F.lit("["), _c(col), F.lit(",0]"))) == 2))


def is_json_object(col) -> Column:
    """Whether the text is exactly one JSON object; white space around it is allowed."""
    return F.coalesce(_one_json_value(col) & _c(col).rlike(r"^\s*\{"), F.lit(False))


def json_object(col) -> Column:
    """A JSON object text as a map of its top-level values, each as text.

    Strings keep their content, numbers and nested values their JSON text, and
    JSON null becomes null. A repeated key reads as its last value. Text that is
    not exactly one JSON object gives null; white space around it is allowed.
    """
    found = F.when(_one_json_value(col), F.from_json(_c(col), "map<string,string>", STRICT_JSON))

    def last_values(m: Column) -> Column:
        keys = F.map_keys(m)
        kept = F.filter(F.map_entries(m), lambda e, i: ~F.exists(
            F.slice(keys, i + 2, F.size(keys)), lambda k: k == e["key"]))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), m).otherwise(
            F.map_from_entries(kept))

    # The one-element array binds the decoded map, so that it is decoded once.
    return F.transform(F.array(found), last_values)[0]


def json_member(col, key: str, kind: str = "map<string,string>") -> Column:
    """The value of a top-level key if it is an object (or of another ``kind``), else null."""
    return F.when(_one_json_value(col), F.from_json(_c(col), f"`{key}` {kind}", STRICT_JSON)[key])


def encode_record(struct_col: Column) -> Column:
    """A record as JSON text with null fields kept."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def money2(col) -> Column:
    """A number with exactly two decimals, rounded half up on its decimal value.

    Java's ``%.2f`` rounds the shortest decimal form of a double half up, which
    is the decimal value a reader sees. Null gives 'nan'.
    """
    c = _c(col)
    return F.when(c.isNull(), F.lit("nan")).otherwise(F.format_string("%.2f", c))


def decimal_money2(col) -> Column:
    """A decimal with exactly two places, rounded half up; null gives 'nan'."""
    c = _c(col)
    return F.when(c.isNull(), F.lit("nan")).otherwise(
        F.round(c, 2).cast("decimal(38,2)").cast("string"))


def lookup_color(col, colors: dict[str, str], default: str) -> Column:
    """Colour for an exact key, or ``default`` for any other or null key."""
    pairs = []
    for key, value in colors.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _c(col)), F.lit(default))
