"""Wind directions as compass points."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, pmod

# The 16 compass points, clockwise from north.
COMPASS_POINTS = tuple("N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split())


def compass_point_name(point_idx: Column) -> Column:
    return get(lit(list(COMPASS_POINTS)), point_idx)


def compass_point(degrees: Column) -> Column:
    """Return the compass point nearest to a bearing in integer degrees, which may be negative or exceed 360."""
    sector_width = 360 / len(COMPASS_POINTS)
    shifted_bearing = pmod(pmod(degrees, 360) + sector_width / 2, 360)
    return compass_point_name(floor(shifted_bearing / sector_width).cast("int"))
