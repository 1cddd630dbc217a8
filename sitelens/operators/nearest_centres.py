"""The nearest centre of every point, however far away it is."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.geo import EARTH_RADIUS_M
from sitelens.operators.search import within_radius
from sitelens.session import staged

#: Most points have a centre within the first radius; each later round looks this many times as far.
FIRST_RADIUS_M, GROWTH = 10_000.0, 4
FARTHEST_M = math.pi * EARTH_RADIUS_M


def is_finite(c: str) -> Column:
    return F.abs(c) < F.lit(math.inf)  # false for NaN, which Spark sorts above infinity


def nearest_centres(points: DataFrame, centres: DataFrame) -> DataFrame:
    """(lat, lon, centre_no, distance_m) for each distinct finite coordinate pair of ``points``.

    ``centres`` needs line_no, lat and lon; equal distances go to the smaller
    line_no.  Without any centre the result is empty.

    The nearest centre within some radius is the nearest of all, so points that
    find one are settled and only the others look farther.  Every round is an
    equi-join on grid cells.
    """
    sites = centres.where(is_finite("lat") & is_finite("lon")).groupBy(
        F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon")).agg(F.min("line_no").alias("line_no"))
    sites = staged(sites, "nearest_centres")
    left = staged(points.where(is_finite("lat") & is_finite("lon")).select("lat", "lon").distinct(), "nearest_centres")
    radius, settled = FIRST_RADIUS_M, []
    while True:
        near = within_radius(left, sites, radius).groupBy("lat", "lon").agg(
            F.min(F.struct("distance_m", "line_no")).alias("_best"))
        settled.append(staged(near.select("lat", "lon", F.col("_best.line_no").alias("centre_no"),
                                          F.col("_best.distance_m").alias("distance_m")), "nearest_centres"))
        left = left.join(settled[-1], ["lat", "lon"], "left_anti")
        if radius > FARTHEST_M or left.isEmpty():
            break
        left, radius = staged(left, "nearest_centres"), radius * GROWTH
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found
