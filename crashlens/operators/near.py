"""Joins by distance on the ground, through a grid of cells.

Distances are planar: a degree of latitude has the same length everywhere, a degree of longitude
shrinks with the cosine of a latitude that the caller chooses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEGREE_M = 111_195.0
CELL = ["cell_row", "cell_col"]


def ground_distance(lat: Column, lon: Column, to_lat: Column, to_lon: Column, at_lat: Column) -> Column:
    """Metres between two points, longitudes being scaled as at the latitude ``at_lat``."""
    return F.hypot((to_lat - lat) * DEGREE_M, (to_lon - lon) * DEGREE_M * F.cos(F.radians(at_lat)))


def distance_to_line(lat: Column, lon: Column, line: tuple[Column, Column, Column, Column]) -> Column:
    """Metres from a point to the nearest point of a straight line, given by the latitude and longitude of both ends."""
    from_lat, from_lon, to_lat, to_lon = line
    scale = DEGREE_M * F.cos(F.radians(lat))
    x, y = (lon - from_lon) * scale, (lat - from_lat) * DEGREE_M
    dx, dy = (to_lon - from_lon) * scale, (to_lat - from_lat) * DEGREE_M
    along = F.coalesce(F.try_divide(x * dx + y * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(x - along * dx, y - along * dy)


def with_cell(points: DataFrame, lat: str, lon: str, cell_m: float) -> DataFrame:
    """``points`` with the grid cell that each lies in."""
    size = cell_m / DEGREE_M
    return points.withColumn("cell_row", F.floor(F.col(lat) / size)).withColumn("cell_col", F.floor(F.col(lon) / size))


def with_cells_near(lines: DataFrame, ends: tuple[str, str, str, str], reach_m: float, cell_m: float) -> DataFrame:
    """``lines`` repeated for every cell that may hold a point within ``reach_m`` of the line.

    ``ends`` names the columns with the latitude and longitude of both ends, which are the same for a single
    point. A line runs through a row of cells in a range of longitudes, so a long slanting one enters few
    cells besides its own. Holds up to 89.9 degrees of latitude.
    """
    from_lat, from_lon, to_lat, to_lon = map(F.col, ends)
    size, margin = cell_m / DEGREE_M, reach_m / DEGREE_M * 1.001 + 1e-9

    def cells(a: Column, b: Column, around: Column) -> Column:
        return F.explode(F.sequence(F.floor((F.least(a, b) - around) / size), F.floor((F.greatest(a, b) + around) / size)))

    rows = lines.withColumn("cell_row", cells(from_lat, to_lat, F.lit(margin)))
    south, north = F.col("cell_row") * size - margin, (F.col("cell_row") + 1) * size + margin

    def longitude_at(lat: Column, if_level: Column) -> Column:
        along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(lat - from_lat, to_lat - from_lat)))
        return F.when(from_lat == to_lat, if_level).otherwise(from_lon + along * (to_lon - from_lon))

    shrunk = F.greatest(F.cos(F.radians(F.greatest(F.abs(south), F.abs(north)))), F.lit(0.001))
    return rows.withColumn("cell_col", cells(longitude_at(south, from_lon), longitude_at(north, to_lon), margin / shrunk))
