"""Validation rules for the history tables. Rejected rows are returned, never silently dropped."""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from weatherlake.functions.coercion import real_date


@dataclass(frozen=True)
class Limits:
    """Physically plausible ranges, with inclusive bounds."""

    temp_c: tuple[float, float] = (-60.0, 65.0)
    humidity: tuple[int, int] = (0, 100)

    def temp_passes(self) -> Column:
        """Check that the temperature is non-null and in range. NaN sorts above every number, so it fails too."""
        return col("temp_c").isNotNull() & col("temp_c").between(*self.temp_c)

    def humidity_passes(self) -> Column:
        return col("humidity").isNull() | col("humidity").between(*self.humidity)

    def passes(self) -> Column:
        return self.temp_passes() & self.humidity_passes()

    def first_failed_rule(self) -> Column:
        return when(~self.temp_passes(), "temp_c").when(
            ~self.humidity_passes(), "humidity"
        )


PLAUSIBLE_LIMITS = Limits()


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Each input row is in exactly one, and rejected rows have a ``reason`` column."""

    accepted: DataFrame
    refused: DataFrame


def has_required(*columns: str) -> Column:
    return reduce(and_, [col(column).isNotNull() for column in columns])


def validate_observations(
    observations: DataFrame, limits: Limits = PLAUSIBLE_LIMITS
) -> ValidationResult:
    """Split observations by range checks. If both rules fail, the temperature rule is reported."""
    return ValidationResult(
        observations.filter(limits.passes()),
        observations.filter(~limits.passes()).withColumn(
            "reason", limits.first_failed_rule()
        ),
    )


def validate_forecast_dates(forecasts: DataFrame) -> ValidationResult:
    """Parse ``forecast_date`` as a date and reject rows where it is missing or invalid.

    Forecast values are not range-checked: the history keeps what the feed predicted.
    """
    date_text = col("forecast_date")
    reason = when(date_text.isNull(), "missing_date").otherwise("invalid_date")
    rejected = forecasts.filter(real_date(date_text).isNull()).withColumn(
        "reason", reason
    )
    return ValidationResult(
        forecasts.withColumn("forecast_date", real_date(date_text)).filter(
            has_required("forecast_date")
        ),
        rejected.withColumnRenamed("forecast_date", "date_text"),
    )
