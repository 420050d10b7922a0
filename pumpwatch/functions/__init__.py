"""Column expressions shared by the operators: parsing, coercion and labels."""

from pumpwatch.functions.columns import (
    day_first_time,
    decimal_money2,
    decimal_text,
    encode_record,
    feed_time_text,
    is_json_object,
    iso_date,
    json_member,
    json_object,
    lookup_color,
    money2,
    nan_to_null,
    ntz,
    number_or_zero,
    read_decimal,
    time_hour,
)

__all__ = [
    "day_first_time", "decimal_money2", "decimal_text", "encode_record", "feed_time_text",
    "is_json_object", "iso_date", "json_member", "json_object", "lookup_color", "money2", "nan_to_null", "ntz", "number_or_zero",
    "read_decimal", "time_hour",
]
