"""Find runs of consecutive rows with equal values (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from weatherlake.operators.series import Series, sum_of


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    min_length: int = 1,
) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` rows with equal ``value_cols`` within a key.

    Comparison is null-safe. The result contains ``keys``, ``value_cols``, the run's ``length`` and three
    structs of ``order_cols``: for the run's ``first`` and ``last`` rows, and for the ``following``
    row, if any. With the default ``min_length``, ``number`` is the run's 1-based index within its key.

    A single window pass over all rows finds the run boundaries. Only those rows are then used to
    pair each start with its end.
    """

    def neighbour_struct(neighbour: str, columns: Sequence[str]) -> Column:
        return when(
            col(neighbour).isNotNull(),
            struct(*[f"{neighbour}.{column}" for column in columns]),
        )

    is_start, is_end = (
        ~struct(*value_cols).eqNullSafe(neighbour_struct(neighbour, value_cols))
        for neighbour in ("previous", "next")
    )
    end_struct = struct(
        "row_number",
        struct(*order_cols).alias("last"),
        neighbour_struct("next", order_cols).alias("following"),
    )
    boundaries = (
        Series.of(df.select(*keys, *order_cols, *value_cols), keys, order_cols)
        .with_neighbours(*order_cols, *value_cols)
        .with_running(row_number=sum_of(lit(1)))
        .with_columns(starts=is_start, ending=when(is_end, end_struct))
        .narrowed(
            (is_start | is_end) if min_length <= 1 else (is_start != is_end),
            *value_cols,
            "row_number",
            "starts",
            "ending",
        )
    )
    run_end = coalesce("ending", "next.ending")
    return (
        boundaries.with_neighbours("ending")
        .with_running(number=sum_of(col("starts").cast("int")))
        .rows.filter("starts")
        .select(
            *keys,
            *value_cols,
            "number",
            (run_end["row_number"] - col("row_number") + 1).alias("length"),
            struct(*order_cols).alias("first"),
            run_end["last"].alias("last"),
            run_end["following"].alias("following"),
        )
        .filter(col("length") >= min_length)
    )
