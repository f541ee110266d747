"""Lenient number parsing: text that is not a plain decimal number becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorstar.functions.text import strip_ws

# Optional sign, digits with an optional fraction (or a fraction alone) and an
# optional exponent.  Hex floats, Java suffixes (1d, 1f), thousands separators
# and NaN are deliberately not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c, data_type: T.DataType | None = None) -> Column:
    """Read a column as a double; anything that is not a number is null, never NaN.

    ``data_type`` is the column's current type when known; numeric columns are
    only widened (and NaN made null), text goes through the decimal pattern.
    """
    col = _col(c)
    if data_type is not None and isinstance(data_type, T.NumericType):
        as_double = col.cast("double")
        return F.when(~F.isnan(as_double), as_double)
    if data_type is not None and isinstance(data_type, T.BooleanType):
        return col.cast("double")
    text = strip_ws(col.cast("string"))
    return (F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
            .when(text.rlike(INFINITY_PATTERN),
                  F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))))


def to_integer(c) -> Column:
    """Read text as a 64-bit integer when it is one (sign and digits), else null."""
    text = strip_ws(_col(c).cast("string"))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def fill_zero(c) -> Column:
    """Default a missing measure to 0."""
    return F.coalesce(_col(c), F.lit(0.0))
