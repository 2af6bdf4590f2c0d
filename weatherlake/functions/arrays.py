"""Per-row reductions over array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit


def first_element(elements: Column) -> Column:
    """Return the first element, or null for a null or empty array. The feed wraps single objects in arrays."""
    return get(elements, 0)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
