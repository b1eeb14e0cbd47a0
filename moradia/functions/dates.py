"""Strict parsing of raw date text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moradia.rules import DATE_FORMAT, DATE_TEXT_PATTERN


def parse_date(col: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text into a date; anything else becomes null.

    The text must be exactly a four-digit year, a one- or two-digit month and
    a one- or two-digit day naming a real calendar day. Padding, other
    layouts (``dd/MM/yyyy``, ``20190307``) and impossible days give null. The
    shape test guards the formatter, which would otherwise accept extra
    leading zeros in the month.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, DATE_FORMAT))


def to_date_column(df: DataFrame, name: str) -> Column:
    """Date expression for ``name`` whatever its stored type.

    Raw tables keep dates as text, cleaned tables as dates; both read the same.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(name))
    return parse_date(F.col(name).cast("string"))
