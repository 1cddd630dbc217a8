"""Choosing few centres that together cover many points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.geo import EARTH_RADIUS_M, haversine_m
from sitelens.operators.search import DEFAULT_RADIUS_M, within_radius
from sitelens.session import staged


def covering_centres(centres: DataFrame, places: DataFrame, n: int, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(step, line_no, new_places, covered): centres picked one after another for the most new places.

    Ties go to the smaller line_no, and picking ends after ``n`` steps or when
    no centre adds a place.  The places near each centre are counted once.  Each
    step then takes the places that its pick is the first to cover off the other
    centres' counts, so only counts are shuffled and written, never the pairs.
    """
    spark = places.sparkSession
    points = staged(places.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("places")), "coverage")
    sites = staged(centres.select("line_no", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")), "coverage")

    def counted(some: DataFrame, name: str) -> DataFrame:
        return within_radius(some, sites, radius_m).groupBy("line_no", "c_lat", "c_lon").agg(F.sum("places").alias(name))

    covers = lambda c: haversine_m(c["c_lat"], c["c_lon"], F.col("lat"), F.col("lon")) <= radius_m
    # No place within the radius is farther north or south than this; it spares most places the trigonometry.
    band = math.degrees(radius_m / EARTH_RADIUS_M) + 1e-6
    left = staged(counted(points, "new"), "coverage")
    picks: list[tuple[int, int, int, int]] = []
    picked = []
    total = 0
    while len(picks) < n:
        best = left.where("new > 0").orderBy(F.desc("new"), "line_no").first()
        if best is None:
            break
        total += best.new
        picks.append((len(picks) + 1, best.line_no, best.new, total))
        pick = F.struct(F.lit(best.c_lat).alias("c_lat"), F.lit(best.c_lon).alias("c_lon"))
        first_covered = points.where(F.col("lat").between(best.c_lat - band, best.c_lat + band)).where(covers(pick))
        if picked:
            first_covered = first_covered.where(~F.exists(F.array(*picked), covers))
        picked.append(pick)
        taken = counted(first_covered, "_taken").select("line_no", "_taken")
        left = staged(left.join(taken, "line_no", "left").select(
            "line_no", "c_lat", "c_lon", (F.col("new") - F.coalesce("_taken", F.lit(0))).alias("new")), "coverage")
    return spark.createDataFrame(picks, "step int, line_no bigint, new_places bigint, covered bigint")
