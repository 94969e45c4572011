"""Column functions shared by the cleaners, the warehouse and the reports."""

from retailstar.functions.text import (
    NULL_TOKENS,
    apply_null_tokens,
    normalize_email,
    normalize_phone,
    strip_text,
)
from retailstar.functions.parse import (
    MIXED_TIMESTAMP_FORMATS,
    is_false_truthy,
    parse_bool_locale,
    parse_bool_truthy,
    parse_decimal,
    parse_integer,
    parse_timestamp,
    parse_timestamp_mixed,
)
from retailstar.functions.calendar import month_name, round_money, weekday_monday0

__all__ = [
    "NULL_TOKENS",
    "MIXED_TIMESTAMP_FORMATS",
    "apply_null_tokens",
    "normalize_email",
    "normalize_phone",
    "strip_text",
    "is_false_truthy",
    "parse_bool_locale",
    "parse_bool_truthy",
    "parse_decimal",
    "parse_integer",
    "parse_timestamp",
    "parse_timestamp_mixed",
    "month_name",
    "round_money",
    "weekday_monday0",
]
