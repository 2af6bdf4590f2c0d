"""Table-wide aggregates and min-max scaling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return ``aggregate`` over all of ``df`` as a scalar subquery that any row can use without a join."""
    return df.agg(aggregate).scalar()


def minmax_normalise(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Scale each column to [0, 1] using its minimum and maximum, ignoring nulls.

    ``column_mapping`` maps each source column to its output column. A constant column has zero range
    and produces null.
    """
    bounds = struct(
        *[
            struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c)
            for c in column_mapping
        ]
    )

    def scale_column(column: str) -> Column:
        column_bounds = col("_spans")[column]
        return try_divide(
            col(column) - column_bounds["low"],
            column_bounds["high"] - column_bounds["low"],
        )

    return (
        df.withColumn("_spans", global_aggregate(df, bounds))
        .withColumns(
            {target: scale_column(source) for source, target in column_mapping.items()}
        )
        .drop("_spans")
    )
