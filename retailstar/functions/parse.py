"""Parsers from raw text to typed values.

Every parser returns NULL when the text is not a valid value, never raises,
and stays a JVM expression (regular expressions and casts), so whole-stage
code generation covers it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailstar.functions.text import strip_text

# Formats tried in this order for a column of mixed date formats. A value
# that is ambiguous between month-first and day-first is read month first.
MIXED_TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "MM.dd.yyyy",
    "dd.MM.yyyy",
)

# Formats whose text Spark's cast to TIMESTAMP_NTZ reads as is.
_ISO_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-ddTHH:mm:ss", "yyyy-MM-dd")

_FIELDS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}
_TOKEN = re.compile(r"yyyy|MM|dd|HH|mm|ss|'[^']*'|.", re.S)


def format_regex(fmt: str) -> tuple[str, str]:
    """Compile a fixed-width date pattern to (full-match regex, ISO replacement).

    ``fmt`` uses the field letters yyyy, MM, dd, HH, mm and ss; other
    characters, or text in single quotes, are literals. The replacement
    rearranges the captured fields into ``yyyy-MM-dd HH:mm:ss`` text, with
    ``00`` for missing time fields.
    """
    regex, groups = [], {}
    for tok in _TOKEN.findall(fmt):
        if tok in _FIELDS:
            groups[tok] = len(groups) + 1
            regex.append(r"(\d{%d})" % _FIELDS[tok])
        elif tok.startswith("'") and len(tok) > 1:
            regex.append(re.escape(tok[1:-1]))
        else:
            regex.append(re.escape(tok))
    missing = [f for f in ("yyyy", "MM", "dd") if f not in groups]
    if missing:
        raise ValueError(f"date pattern {fmt!r} lacks {missing}")

    def ref(field: str) -> str:
        return f"${groups[field]}" if field in groups else "00"

    iso = f"{ref('yyyy')}-{ref('MM')}-{ref('dd')} {ref('HH')}:{ref('mm')}:{ref('ss')}"
    return "^" + "".join(regex) + r"\z", iso


def parse_timestamp(c: Column | str, fmt: str) -> Column:
    """TIMESTAMP_NTZ of a value written exactly in ``fmt``, else NULL.

    The text must match the pattern completely (no padding, fixed field
    widths) and denote a real calendar time; ``2024-02-30`` is NULL. The
    result does not depend on the session time zone.
    """
    c = F.col(c) if isinstance(c, str) else c
    regex, iso = format_regex(fmt)
    if fmt in _ISO_FORMATS:
        # ISO-shaped text reads as a time directly once its shape is checked.
        return F.when(c.rlike(regex), c.try_cast("timestamp_ntz"))
    return F.when(c.rlike(regex), F.regexp_replace(c, regex, iso).try_cast("timestamp_ntz"))


def parse_timestamp_mixed(c: Column | str, formats=MIXED_TIMESTAMP_FORMATS) -> Column:
    """The first of ``formats`` that yields a valid time, per value."""
    return F.coalesce(*[parse_timestamp(c, f) for f in formats])


def parse_decimal(c: Column | str, type_: str = "decimal(18,4)") -> Column:
    """Decimal value of plain or scientific text (``1e3``); NULL otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(type_)


# Plain or scientific notation, as a decimal cast reads it.
NUMBER_PATTERN = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*\z"


def parse_number(c: Column | str) -> Column:
    """The value of a number of any size or precision, to test its sign; NULL if the text is no number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_integer(c: Column | str, type_: str = "bigint") -> Column:
    """Integer value of the text; a zero fraction (``12.0``) is allowed.

    Text with a non-zero fraction, non-numeric text and values outside the
    target type give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    d = c.try_cast("decimal(38,10)")
    # Plain digits take the cheap integer cast; only other forms pay for decimals.
    return F.coalesce(c.try_cast(type_), F.when(d == F.floor(d), d.try_cast(type_)))


def is_false_truthy(c: Column) -> Column:
    """True for numeric zero or the word ``false`` in any case."""
    s = strip_text(c)
    return (s.try_cast("decimal(38,10)") == 0) | (F.lower(s) == "false")


def parse_bool_truthy(c: Column | str) -> Column:
    """Truthiness of a cell: false only for numeric zero or ``false``.

    Every other value, NULL and non-Latin words included, is true.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.coalesce(is_false_truthy(c), F.lit(False)), F.lit(False)).otherwise(F.lit(True))


# Localised boolean words: Latin words in any case, Russian words as written.
LOCALE_TRUE_WORDS = ("true",)
LOCALE_FALSE_WORDS = ("false",)
LOCALE_TRUE_TEXT = ("1", "1.0", "ИСТИНА")
LOCALE_FALSE_TEXT = ("0", "0.0", "ЛОЖЬ")


def parse_bool_locale(c: Column | str) -> Column:
    """Localised boolean: TRUE/true/1/1.0/ИСТИНА and FALSE/false/0/0.0/ЛОЖЬ.

    Anything else, NULL included, is NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = strip_text(c)
    low = F.lower(s)
    return (
        F.when(low.isin(*LOCALE_TRUE_WORDS) | s.isin(*LOCALE_TRUE_TEXT), F.lit(True))
        .when(low.isin(*LOCALE_FALSE_WORDS) | s.isin(*LOCALE_FALSE_TEXT), F.lit(False))
    )
