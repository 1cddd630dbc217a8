"""Search areas that follow the density of places, so that no answer is cut at a full page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.geo import EARTH_RADIUS_M, haversine_m
from sitelens.operators.nearest_centres import is_finite
from sitelens.operators.search import DEFAULT_PAGE_SIZE, sharing_tokens, within_radius
from sitelens.session import staged

#: Sides of the largest boxes in degrees, a power of two so that quarters nest exactly.
FIRST_SIDE = 0.5
#: Areas of this radius aren't split further, however many places they hold.
SMALLEST_RADIUS_M = 100

BOX = ["keyword", "box_row", "box_col"]


def _with_circle(boxes: DataFrame, side: float) -> DataFrame:
    """Boxes with their middle (c_lat, c_lon) and the whole metres from there to the farthest corner."""
    edges = [[F.col(c) * side, (F.col(c) + 1) * side] for c in ("box_row", "box_col")]
    placed = boxes.withColumns({"c_lat": (F.col("box_row") + 0.5) * side, "c_lon": (F.col("box_col") + 0.5) * side})
    corners = [haversine_m("c_lat", "c_lon", lat, lon) for lat in edges[0] for lon in edges[1]]
    return placed.withColumn("radius_m", F.ceil(F.greatest(*corners)).cast("int"))


def search_areas(keywords: DataFrame, places: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """(keyword, level, box_row, box_col, lat, lon, radius_m, places): circles to search for each keyword.

    A keyword's candidates are the places that share a word with it.  Boxes of
    ``FIRST_SIDE`` degrees that hold a candidate are quartered until the circle
    around a box has at most ``page_size`` candidates or is as small as
    ``SMALLEST_RADIUS_M``.  Each candidate lies in exactly one of the boxes left.
    Places without finite coordinates take no part.

    Candidates at equal coordinates are counted once and carried as a number.  Boxes
    that hold more than a page themselves are split without looking at their circle,
    so only thinly filled boxes meet the candidates around them.
    """
    located = places.where(is_finite("lat") & is_finite("lon")).select("name", "lat", "lon")
    points = staged(sharing_tokens(located, keywords, []).groupBy("keyword", "lat", "lon")
                    .agg(F.count(F.lit(1)).alias("n")), "search_areas")
    level, side, parents, areas = 0, FIRST_SIDE, None, None
    while True:
        boxes = points.groupBy("keyword", F.floor(F.col("lat") / side).alias("box_row"),
                               F.floor(F.col("lon") / side).alias("box_col")).agg(F.sum("n").alias("inside"))
        if parents is not None:
            halves = {f"_{c}": F.floor(F.col(c) / 2) for c in BOX[1:]}
            split = parents.select("keyword", *[F.col(c).alias(f"_{c}") for c in BOX[1:]])
            boxes = boxes.withColumns(halves).join(split, ["keyword", *halves], "left_semi").drop(*halves)
        boxes = staged(_with_circle(boxes, side), "search_areas")
        can_split = F.col("radius_m") > SMALLEST_RADIUS_M
        crowded = can_split & (F.col("inside") > page_size)
        # No circle of this level is wider than one on the equator.
        widest = EARTH_RADIUS_M * side * 0.0175 + 1
        around = (within_radius(points, boxes.where(~crowded), widest, keys=["keyword"])
                  .where(F.col("distance_m") <= F.col("radius_m"))
                  .groupBy(*BOX, "c_lat", "c_lon", "radius_m").agg(F.sum("n").alias("places")))
        around = staged(around, "search_areas")
        full = can_split & (F.col("places") > page_size)
        kept = around.where(~full).select("keyword", F.lit(level).alias("level"), "box_row", "box_col",
                                          F.col("c_lat").alias("lat"), F.col("c_lon").alias("lon"), "radius_m", "places")
        areas = kept if areas is None else areas.unionByName(kept)
        parents = boxes.where(crowded).select(*BOX).unionByName(around.where(full).select(*BOX))
        if parents.isEmpty():
            return areas
        level, side = level + 1, side / 2
