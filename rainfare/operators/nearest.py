"""Exact geospatial nearest-neighbour search using equi-joins on a multi-resolution grid.

Points are converted to unit vectors and indexed in cubic cells, so the poles and date line need no special handling.
A search radius of half a cell width overlaps at most the eight cells around a point. One representative site per cell
first gives each point an upper bound on its nearest-site distance. The point is then compared only with the sites in
its eight neighbouring cells on the finest grid that covers this bound.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.geo import (
    EARTH_RADIUS_MILES,
    great_circle_miles,
    is_valid_coordinate,
)

# Cell widths in Earth radii. The first covers any distance on the globe; the last is about 100 metres.
_CELL_WIDTHS = [8 / 2**level for level in range(20)]
_CELL_KEY_COLUMNS = ["_width", "_x", "_y", "_z"]


def find_nearest_site(
    points: DataFrame, point_key: str, sites: DataFrame, site_key: str
) -> DataFrame:
    """Return ``point_key``, ``site_key`` and ``miles`` for each point's nearest site, with no distance limit.

    Ties are broken by the lowest site key. Both inputs need ``latitude`` and ``longitude``; rows with invalid
    coordinates are ignored. ``sites`` is read twice.
    """
    widths = F.explode(F.lit(_CELL_WIDTHS))
    indexed_sites = (
        sites.filter(is_valid_coordinate())
        .groupBy("latitude", "longitude")
        .agg(F.min(site_key).alias(site_key))
        .withColumn("_width", widths)
        .withColumns(
            {axis: F.floor(position) for axis, position in _grid_position().items()}
        )
        .select(
            *_CELL_KEY_COLUMNS,
            F.struct(site_key, "latitude", "longitude").alias("site"),
        )
    )
    representative_sites = indexed_sites.groupBy(*_CELL_KEY_COLUMNS).agg(
        F.min("site").alias("site")
    )
    miles = great_circle_miles(
        "latitude", "longitude", "site.latitude", "site.longitude"
    )

    valid_points = points.filter(is_valid_coordinate()).select(
        point_key, "latitude", "longitude"
    )
    points_with_radius = (
        _expand_to_neighbour_cells(valid_points.withColumn("_width", widths))
        .join(representative_sites, _CELL_KEY_COLUMNS)
        .groupBy(*valid_points.columns)
        .agg((F.min(miles) / EARTH_RADIUS_MILES).alias("_reach"))
        .withColumn(
            "_width",
            F.array_min(
                F.filter(
                    F.lit(_CELL_WIDTHS), lambda width: width > 2.001 * F.col("_reach")
                )
            ),
        )
    )
    return (
        _expand_to_neighbour_cells(points_with_radius)
        .join(indexed_sites, _CELL_KEY_COLUMNS)
        .groupBy(point_key)
        .agg(
            F.min(F.struct(miles.alias("miles"), f"site.{site_key}")).alias("_nearest")
        )
        .select(point_key, f"_nearest.{site_key}", "_nearest.miles")
    )


def _grid_position() -> dict[str, Column]:
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    width = F.col("_width")
    return {
        "_x": F.cos(latitude) * F.cos(longitude) / width,
        "_y": F.cos(latitude) * F.sin(longitude) / width,
        "_z": F.sin(latitude) / width,
    }


def _expand_to_neighbour_cells(points: DataFrame) -> DataFrame:
    for axis, position in _grid_position().items():
        lower = F.floor(position - 0.5)
        points = points.withColumn(axis, F.explode(F.array(lower, lower + 1)))
    return points
