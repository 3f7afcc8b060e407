"""Coordinates and distances on a spherical earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check whether latitude and longitude are both within their valid ranges."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def is_valid_fix(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Check whether a GPS fix is valid. Excludes (0, 0), which receivers report when they have no fix."""
    return is_valid_coordinate(latitude, longitude) & (
        (F.col(latitude) != 0) | (F.col(longitude) != 0)
    )


def great_circle_miles(
    from_latitude: str, from_longitude: str, to_latitude: str, to_longitude: str
) -> Column:
    """Return the haversine distance in miles: exactly 0 for identical points, and null if any coordinate is null."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(end) - F.col(start)) / 2), 2)

    cos_product = F.cos(F.radians(from_latitude)) * F.cos(F.radians(to_latitude))
    hav_angle = haversine(from_latitude, to_latitude) + cos_product * haversine(
        from_longitude, to_longitude
    )
    return (
        2
        * EARTH_RADIUS_MILES
        * F.atan2(F.sqrt(hav_angle), F.sqrt(F.abs(1 - hav_angle)))
    )
