"""Column expressions that read text as numbers and dates, and render values as text.

Every rule compares typed values, but file sources deliver text. These helpers keep the
parsing strict (a value either has the expected shape or fails its rule) and stay inside
Spark's built-in functions, so they run in whole-stage codegen on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A number written as text: optional sign, digits, optional point followed by digits.
# Surrounding spaces are trimmed first; NaN, thousands separators and words do not match.
# Patterns end in \z: Java's $ would also accept a trailing line break.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Exact decimal used to compare numbers read from text; wide enough for money and counts.
_EXACT = T.DecimalType(38, 18)

# Money in results, and amounts before they are summed: rounding comes after the sum.
MONEY = T.DecimalType(38, 2)
_AMOUNT = T.DecimalType(38, 10)

DEFAULT_DATE_FORMAT = "dd/MM/yyyy"


def quoted(column: str) -> str:
    """A column's name for use in expressions; without quotes, a dot would ask for a nested field."""
    return f"`{column.replace('`', '``')}`"


def col_of(column: str | Column) -> Column:
    """The column of a frame with this very name, dots included."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def date_format_regex(fmt: str) -> str:
    """Anchored regex for the shape of a datetime pattern such as ``dd/MM/yyyy``.

    ``try_to_date`` alone accepts some loose shapes; the regex pins the digit count of every
    number, so that ``1/1/2023`` or ``2023-01-01`` fail a ``dd/MM/yyyy`` rule. A single letter
    stands for one or two digits (four in a year), three or more for the name of a month or day,
    those of time zones for an offset or name, and quoted text for itself.
    """
    out = []
    for literal, letter, other in re.findall(r"'([^']*)'|(([A-Za-z])\3*|.)", fmt):
        token = letter or literal
        if not letter or not token[0].isalpha():
            out.append(re.escape(token or "'"))
        elif token[0] in "Ea" or token[0] in "ML" and len(token) > 2:
            out.append(r"[\p{L}.]+")
        elif token[0] in "XxZ":
            out.append("(?:Z|[+-][0-9:]+)")
        elif token[0] in "VzOv":
            out.append(r"[\p{L}0-9_/:+-]+")
        elif token in ("y", "u"):
            out.append("[0-9]{4}")
        else:
            out.append("[0-9]{1,2}" if len(token) == 1 else "[0-9]{%d}" % len(token))
    return "^" + "".join(out) + r"\z"


def parsed_date(column: str | Column, dtype: T.DataType, fmt: str = DEFAULT_DATE_FORMAT) -> Column:
    """The value as a DATE, or NULL when it is NULL or does not parse.

    Text must have exactly the shape of ``fmt`` and name a real calendar day. Timestamps are
    compared by calendar date. Other values are read as their text, so a whole number can be a
    date in the format ``yyyyMMdd``.
    """
    c = col_of(column)
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    text = c if is_text(dtype) else value_text(c, dtype)
    return F.when(text.rlike(date_format_regex(fmt)), F.try_to_date(text, fmt))


def parsed_number(column: str | Column, dtype: T.DataType) -> Column:
    """The value as an exact decimal (text) or as itself (numeric columns).

    Text that does not have the number shape, or is too long for the exact decimal, gives NULL.
    """
    c = col_of(column)
    if is_text(dtype):
        trimmed = F.trim(c)
        return F.when(trimmed.rlike(NUMBER_TEXT), trimmed.try_cast(_EXACT))
    if is_numeric(dtype):
        return c
    raise TypeError(f"column of type {dtype.simpleString()} holds no number")


def exact_amount(column: str | Column) -> Column:
    """A clean amount, already validated as a number, to be summed and then cast to ``MONEY``."""
    return F.trim(col_of(column)).cast(_AMOUNT)


def number_test(column: str | Column, dtype: T.DataType, test) -> Column:
    """Apply ``test`` (a function of a numeric Column) to the value read as a number.

    Text is compared as an exact decimal; text with more digits than the decimal holds is
    compared as a double instead of being dropped. Other values, such as dates, are read as
    their text. NULL when the value is NULL or malformed.
    """
    c = col_of(column)
    if is_numeric(dtype):
        return test(c)
    trimmed = F.trim(value_text(c, dtype))
    exact = trimmed.try_cast(_EXACT)
    wide = trimmed.try_cast(T.DoubleType())
    return F.when(trimmed.rlike(NUMBER_TEXT), F.coalesce(test(exact), test(wide)))


def double_text(column: str | Column) -> Column:
    """A double as plain text with at least one decimal: ``-3.5``, ``0.0``, ``120.0``, ``NaN``.

    Spark's own cast switches to scientific notation outside [1e-3, 1e7); those values are
    rendered through an exact decimal instead.
    """
    c = col_of(column)
    plain_range = (F.abs(c) >= F.lit(1e-3)) & (F.abs(c) < F.lit(1e7))
    as_decimal = c.try_cast(_EXACT).cast("string")
    trimmed = F.regexp_replace(as_decimal, r"0+$", "")
    with_point = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c) | (c == 0) | plain_range | as_decimal.isNull(), c.cast("string"))
        .otherwise(with_point)
    )


def value_text(column: str | Column, dtype: T.DataType) -> Column:
    """The checked value as it appears in a dead-letter row: text, NULL when NULL."""
    c = col_of(column)
    if is_text(dtype):
        return c
    if is_floating(dtype):
        return double_text(c.cast("double"))
    return c.cast("string")
