"""Strict parsing of landed text into typed values.

Collectors print numbers and times in several ways and mix in junk tokens.
The parsers accept exactly the documented literal forms and turn everything
else into NULL, so a bad token can never masquerade as a number (Spark's own
casts accept type suffixes such as ``1d`` and the literals ``NaN``/``Infinity``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exprs import ColumnLike, col, finite_or_null

# A finite decimal literal: sign, digits with optional fraction or a fraction
# alone, optional exponent; nothing else, not even a line end (\z, not $).
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# ISO-8601 date and time, T or one space between, optional 1-6 digit
# fraction, optional Z or +HH:MM / -HH:MM offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def decimal_literal_value(c: ColumnLike) -> Column:
    """Text to double when the whole text is a decimal literal; may still be infinite (1e999)."""
    text = col(c).cast("string")
    return F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double"))


def parse_double(c: ColumnLike) -> Column:
    """Text to double; NULL unless the whole text is a finite decimal literal.

    For whole tables prefer :func:`coerce_numeric`, which evaluates the parse
    once per value instead of once per reference.
    """
    return finite_or_null(decimal_literal_value(c))


def parse_instant(c: ColumnLike) -> Column:
    """ISO text to a UTC timestamp; text without an offset is read as UTC."""
    text = col(c).cast("string")
    with_zone = F.when(text.rlike(OFFSET_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), with_zone.try_cast("timestamp"))


def as_double(c: ColumnLike, dtype: str) -> Column:
    """Coerce a column of any type to double: strict parse for text, cast otherwise."""
    if dtype == "string":
        return parse_double(c)
    return finite_or_null(col(c).cast("double"))


def as_instant(c: ColumnLike, dtype: str) -> Column:
    """Coerce a column to a UTC timestamp: strict parse for text, cast otherwise."""
    if dtype == "string":
        return parse_instant(c)
    if dtype == "timestamp_ntz":
        return F.to_utc_timestamp(col(c), "UTC")
    return col(c).cast("timestamp")
