"""Choosing search centres from parsed city lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_state(cities: DataFrame, state: str | None = "New Calder") -> DataFrame:
    """Cities of one state; ``None`` or an empty string keeps every city."""
    if not state:
        return cities
    return cities.where(F.col("state") == state)


def dedup_cities(cities: DataFrame) -> DataFrame:
    """The first line (smallest line_no) of each exact city name.

    A ``min`` over a struct led by line_no keeps the whole row with partial
    aggregation, so a name used by very many lines is reduced map-side.
    """
    first = cities.groupBy("city").agg(F.min(F.struct("line_no", "state", "lat", "lon")).alias("_c"))
    return first.select(F.col("_c.line_no").alias("line_no"), "city",
                        F.col("_c.state").alias("state"), F.col("_c.lat").alias("lat"),
                        F.col("_c.lon").alias("lon"))


def limit_cities(cities: DataFrame, n: int | None = 50, inclusive: bool = False) -> DataFrame:
    """The first n cities in file order; ``None`` keeps all.

    ``inclusive=True`` takes n + 1, as a loop that tests its limit after
    searching does.
    """
    if n is None or n < 0:
        return cities
    return cities.orderBy("line_no").limit(int(n) + (1 if inclusive else 0))


def city_name_conflicts(valid_cities: DataFrame) -> DataFrame:
    """City names used by two or more valid lines, with the line kept by the city job."""
    return (valid_cities.groupBy("city")
            .agg(F.min("line_no").alias("kept_line_no"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("state").alias("states"))
            .where(F.col("lines") >= 2))
