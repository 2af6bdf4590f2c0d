"""Strict type conversions for feed strings. Malformed values become null.

Spark's casts alone are too permissive: they accept ``nan`` and ``1d`` as numbers and ``2024-6``
as a date, so each cast is guarded by a regex. This is also faster on dirty data, because every
failed cast throws an exception internally.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, when

NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DATE_PATTERN = r"^(?!0000)[0-9]{4}-(?!02-3|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])\z"
TIME_12H_PATTERN = r"^(?:0[1-9]|1[0-2]):[0-5][0-9] [AP]M\z"


def number(text: Column) -> Column:
    """Parse a finite decimal number, with optional sign, fraction and exponent, as a double."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def whole_number(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer. Decimals such as ``60.0`` become null."""
    return when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))


def real_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def clock_minutes(text: Column) -> Column:
    """Parse a 12-hour time formatted exactly like ``05:10 AM`` into minutes after midnight."""
    hour = text.substr(1, 2).try_cast("int") % 12 + when(
        text.endswith("PM"), 12
    ).otherwise(0)
    return when(
        text.rlike(TIME_12H_PATTERN), hour * 60 + text.substr(4, 2).try_cast("int")
    )


def nan_as_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def or_default(value: Column, default: object) -> Column:
    return coalesce(value, lit(default))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
