"""Label formatters for report values. All round half to even and preserve nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit


def _format_with_unit(value: Column, pattern: str, unit: str) -> Column:
    return concat(call_function("format_number", value, lit(pattern)), lit(unit))


def one_decimal(value: Column, unit: str = "") -> Column:
    return _format_with_unit(value, "0.0", unit)


def no_decimals(value: Column, unit: str = "") -> Column:
    return _format_with_unit(value, "0", unit)


def celsius(value: Column) -> Column:
    return one_decimal(value, " °C")
