"""Cell cleaning and text-to-type conversion as Spark column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so cleaning and casting fuse into whole-stage code generation with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode White_Space property, in code point order:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.  Plain ``trim`` strips only U+0020.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cell texts that mean "missing" once trimmed and lower-cased.
NULL_MARKERS = ("", "na", "n/a", "nan", "null")
# The file-level null token, compared exactly.
NULL_TOKEN = "\\N"

# Patterns a cleaned cell must match before it is converted.
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A date, optionally followed by a space or T and a time of day.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
TIME_OF_DAY_PATTERN = r"^[0-9]{2}:[0-9]{2}(:[0-9]{2})?$"
# Texts read as booleans, true ones first.
TRUE_TEXTS = ("true", "True", "TRUE", "1")
FALSE_TEXTS = ("false", "False", "FALSE", "0")


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_cell(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; inner text is kept."""
    return F.btrim(as_column(c), F.lit(UNICODE_WHITESPACE))


def is_null_marker(trimmed: Column) -> Column:
    """True when an already trimmed cell spells a missing value."""
    return F.lower(trimmed).isin(*NULL_MARKERS) | (trimmed == F.lit(NULL_TOKEN))


def null_if_marker(trimmed: Column) -> Column:
    return F.when(~is_null_marker(trimmed), trimmed)


def clean_cell(c: Column | str) -> Column:
    """Trim a cell, then turn null markers into a real null."""
    return null_if_marker(trim_cell(c))


def looks_like_data(c: Column) -> Column:
    """Header test for one cleaned cell: does it look like a number or a date?

    A number is what is left after removing the first '.' and then any
    leading '-' signs, when that is non-empty and all digits.  A date is any
    10-character text with '-' as its 5th and 8th characters.
    """
    no_dot = F.regexp_replace(c, r"^([^.]*)\.", "$1")
    digits = F.regexp_replace(no_dot, r"^-+", "")
    numeric = digits.rlike(r"^[0-9]+$")
    datelike = (F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    return F.coalesce(numeric | datelike, F.lit(False))


def text_to_long(t: Column) -> Column:
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(T.LongType()))


def text_to_double(t: Column) -> Column:
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(T.DoubleType()))


def text_to_date(t: Column) -> Column:
    return F.when(t.rlike(DATE_PATTERN), t.try_cast(T.DateType()))


def text_to_timestamp(t: Column) -> Column:
    return F.when(t.rlike(TIMESTAMP_PATTERN),
                  F.regexp_replace(t, "T", " ").try_cast(T.TimestampNTZType()))


def text_to_boolean(t: Column) -> Column:
    return F.when(t.isin(*TRUE_TEXTS), F.lit(True)).when(t.isin(*FALSE_TEXTS), F.lit(False))


def convert_text(t: Column, dtype: T.DataType) -> Column:
    """Convert cleaned text to ``dtype``; a cell that does not fit gives null."""
    if isinstance(dtype, T.StringType):
        return t
    if isinstance(dtype, T.LongType):
        return text_to_long(t)
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return text_to_long(t).try_cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return text_to_double(t).try_cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return text_to_date(t)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return text_to_timestamp(t).try_cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return text_to_boolean(t)
    raise TypeError(f"no text conversion to {dtype.simpleString()}")


def fits_type(t: Column, kind: str) -> Column:
    """Does cleaned, non-null text fit one of the inferable column kinds?"""
    if kind == "bigint":
        return text_to_long(t).isNotNull()
    if kind == "boolean":
        return t.isin(*TRUE_TEXTS, *FALSE_TEXTS)
    if kind == "date":
        return text_to_date(t).isNotNull()
    if kind == "timestamp_ntz":
        return t.contains(":") & text_to_timestamp(t).isNotNull()
    if kind == "double":
        return text_to_double(t).isNotNull()
    if kind == "time_of_day":
        return t.rlike(TIME_OF_DAY_PATTERN)
    raise ValueError(kind)


def text_sql_type(max_chars: Column) -> Column:
    """``VARCHAR(n)`` for text up to 255 characters, ``TEXT`` beyond or when unknown."""
    return (F.when(max_chars.isNull() | (max_chars > 255), F.lit("TEXT"))
            .otherwise(F.format_string("VARCHAR(%d)", F.greatest(max_chars, F.lit(1)))))
