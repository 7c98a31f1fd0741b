"""Cleaning and strict typing of raw text values.

All functions return native Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python per row.  Casts are strict: a value
either has exactly the documented form or becomes null; Spark's own casts are
more lenient (they accept ``5d``, tabs or ``inf``), so each cast is guarded by
a regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.spec import DATE_FORMAT, NULL_TOKENS

# Optional sign and ASCII digits, spaces allowed around.
BIGINT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# Signed decimal with optional fraction and exponent, or NaN / Infinity.
DOUBLE_PATTERN = (
    r"^ *[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *\z"
)


def date_pattern(fmt: str) -> str:
    """Pattern of the values that are written out exactly as a numeric date format asks; one letter takes one or two digits."""
    parts = re.findall("[A-Za-z]+|[^A-Za-z]+", fmt)
    digits = lambda part: "[0-9]{1,2}" if len(part) == 1 else f"[0-9]{{{len(part)}}}"
    return "^" + "".join(digits(p) if p.isalpha() else re.escape(p) for p in parts) + r"\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs are kept).

    Most values carry no padding, so the trim (which copies the value) runs
    only when the value starts or ends with a space.
    """
    col = _col(c)
    padded = col.startswith(" ") | col.endswith(" ")
    return F.when(padded, F.btrim(col, F.lit(" "))).otherwise(col)


def placeholder_pattern(tokens: Iterable[str] = NULL_TOKENS) -> str:
    """One anchored pattern: optional spaces, a token (or nothing), optional spaces."""
    alternatives = "|".join(r"\Q" + t + r"\E" for t in tokens if t)
    empty = "?" if "" in tokens else ""
    return rf"^ *(?:{alternatives}){empty} *\z"


def is_placeholder(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when a non-null value, stripped of spaces, is one of the missing-value tokens.

    A single compiled pattern keeps the generated code small, so a projection
    over dozens of columns stays inside whole-stage code generation.
    """
    return _col(c).rlike(placeholder_pattern(tuple(tokens)))


def standardize_nulls(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null for placeholders, otherwise the original untrimmed value."""
    col = _col(c)
    return F.when(~is_placeholder(col, tokens), col)


def tokens_readable_as(type_name: str, tokens: Iterable[str] = NULL_TOKENS, fmt: str = DATE_FORMAT) -> bool:
    """Whether any placeholder would read as a value of ``type_name``."""
    pattern = {"bigint": BIGINT_PATTERN, "double": DOUBLE_PATTERN, "date": date_pattern(fmt)}.get(type_name)
    if pattern is None:
        return True
    return any(re.search(pattern.replace(r"\z", r"\Z"), t) for t in tokens)


def try_bigint(c: str | Column) -> Column:
    """64-bit integer from text with an optional sign and ASCII digits, else null."""
    col = _col(c)
    return F.when(col.rlike(BIGINT_PATTERN), strip_spaces(col).try_cast("bigint"))


def try_double(c: str | Column) -> Column:
    """Double from a signed decimal, NaN or Infinity, else null."""
    col = _col(c)
    return F.when(col.rlike(DOUBLE_PATTERN), strip_spaces(col).try_cast("double"))


def parse_date_strict(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Date when the value has exactly the numeric format ``fmt`` and names a real day, else null."""
    col = _col(c)
    return F.when(col.rlike(date_pattern(fmt)), F.try_to_date(col, fmt))


def read_date(c: str | Column, formats: Iterable[str]) -> Column:
    """Struct of ``date`` and ``format``: the first format that the value, without spaces around it, fits and that gives a real day."""
    value = strip_spaces(c)
    ways = [F.struct(parse_date_strict(value, f).alias("date"), F.lit(f).alias("format")) for f in formats]
    return F.coalesce(*[F.when(way["date"].isNotNull(), way) for way in ways])


# Year, month and day, then a 12-hour clock.
CLOCK_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} (?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M\z"


def clock_seconds(c: str | Column) -> Column:
    """Seconds since 1970 of a ``yyyy/MM/dd hh:mm:ss AM`` text, every day having 24 hours, else null."""
    col = _col(c)
    part = lambda start: F.substring(col, start, 2).try_cast("bigint")
    hour = part(12) % 12 + F.when(F.substring(col, 21, 2) == "PM", 12).otherwise(0)
    day = F.unix_date(F.try_to_date(F.substring(col, 1, 10), "yyyy/MM/dd")).cast("bigint")
    return F.when(col.rlike(CLOCK_PATTERN), day * 86400 + hour * 3600 + part(15) * 60 + part(18))


def typed_value(c: str | Column, type_name: str, fmt: str = DATE_FORMAT) -> Column:
    """Read an already cleaned text value as ``bigint``, ``double``, ``date`` or text."""
    if type_name == "bigint":
        return try_bigint(c)
    if type_name == "double":
        return try_double(c)
    if type_name == "date":
        return parse_date_strict(c, fmt)
    return _col(c).cast("string")


def default_key(c: str | Column, default: int) -> Column:
    """Replace a null key by ``default`` (the shared key of unreadable ids)."""
    return F.coalesce(_col(c), F.lit(default).cast("bigint"))
