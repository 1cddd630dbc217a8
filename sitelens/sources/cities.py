"""Parsing the raw semicolon-separated city file.

Each line is ``City;Rank;State;Growth;Population;lat,lon`` with no quoting.
Only fields 0 (city), 2 (state) and 5 (coordinates) are read.  Line order is
carried by ``line_no``, which decides which of several same-named cities wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.text import strip
from sitelens.sources.file_order import number_in_file_order

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
MIN_FIELDS = 6
HEADER_LINE_NO = 0


def _decimal(c):
    value = strip(c)
    return F.when(value.rlike(DECIMAL_PATTERN), value.cast("double"))


def scan_city_file(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a raw city file, or of a folder of files that follow each other by name.

    Lines count from 0, with the header, empty and repeated lines.  Any line
    ending separates them, and their text is left as it is.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return number_in_file_order(lines, "line_no", first=0).select("line_no", "line")


def scan_cities_delimited(lines: DataFrame, header_line_no: int | None = HEADER_LINE_NO) -> DataFrame:
    """Split raw lines into city, state, lat, lon and a ``valid`` flag.

    The line is stripped at both ends and split on every ``;``.  Missing fields
    are NULL.  Coordinates come from field 5 split at its first comma, each part
    stripped and read as a decimal number.  A line is valid when it has at least
    six fields and both coordinates parse.  Nothing is deduplicated here.
    """
    rows = lines if header_line_no is None else lines.where(F.col("line_no") != header_line_no)
    fields = F.split(strip(F.col("line")), ";", -1)
    with_fields = rows.select("line_no", "line", fields.alias("_fields"))
    coords = F.get(F.col("_fields"), 5)
    has_comma = F.instr(coords, ",") > 0
    lat_text = F.when(has_comma, F.substring_index(coords, ",", 1))
    lon_text = F.when(has_comma, F.expr("substr(get(_fields, 5), instr(get(_fields, 5), ',') + 1)"))
    parsed = with_fields.select(
        "line_no", "line",
        F.size("_fields").alias("n_fields"),
        F.get(F.col("_fields"), 0).alias("city"),
        F.get(F.col("_fields"), 2).alias("state"),
        _decimal(lat_text).alias("lat"),
        _decimal(lon_text).alias("lon"))
    valid = (F.col("n_fields") >= MIN_FIELDS) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return parsed.withColumn("valid", valid)


def city_rows(parsed: DataFrame) -> DataFrame:
    return parsed.select("line_no", "city", "state", "lat", "lon")


def valid_cities(parsed: DataFrame) -> DataFrame:
    return city_rows(parsed.where("valid"))


def quarantine_city_lines(parsed: DataFrame) -> DataFrame:
    """Unusable lines with a reason: ``too_few_fields`` or ``bad_coordinates``."""
    return parsed.where(~F.col("valid")).select(
        "line_no", "line",
        F.when(F.col("n_fields") < MIN_FIELDS, F.lit("too_few_fields"))
        .otherwise(F.lit("bad_coordinates")).alias("reason"))
