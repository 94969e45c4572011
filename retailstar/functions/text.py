"""Text normalisers: null tokens, Unicode-aware strip, email and phone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell values that the landed files use for "no value". They are
# matched exactly: case-sensitive and without stripping.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters removed at both ends by strip: all Unicode white space plus the
# information separators U+001C..U+001F (the set Python's str.strip removes).
# Written as an explicit class so that Java regex and RE2 read it alike.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# Phone values treated as missing before and after the phone clean-up.
PHONE_NULL_TOKENS = ("", "nan", "<NA>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apply_null_tokens(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """NULL when the whole value is one of ``tokens``; other values unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_text(c: Column | str) -> Column:
    """Remove Unicode white space and U+001C..U+001F at both ends."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def is_padded(c: Column | str) -> Column:
    """True when stripping would change the value (NULL stays NULL)."""
    c = _col(c)
    return strip_text(c) != c


def normalize_email(c: Column | str) -> Column:
    """Strip, then lower-case. No validation: a blank address becomes ''."""
    return F.lower(strip_text(c))


def normalize_phone(c: Column | str) -> Column:
    """Phone clean-up in its fixed order.

    Exact ``UNKNOWN`` becomes NULL; strip; the phone tokens become NULL;
    every ``+7`` is deleted, then every plain space; the tokens become NULL
    again. A padded `` UNKNOWN `` therefore survives as ``UNKNOWN``.
    """
    c = _col(c)
    step = F.when(c != F.lit("UNKNOWN"), c)
    step = apply_null_tokens(strip_text(step), PHONE_NULL_TOKENS)
    step = F.replace(F.replace(step, F.lit("+7"), F.lit("")), F.lit(" "), F.lit(""))
    return apply_null_tokens(step, PHONE_NULL_TOKENS)
