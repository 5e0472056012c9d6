"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Build a struct of latitude and longitude in degrees and Earth-centred Cartesian x, y and z in km.

    Cartesian coordinates need no special handling at the poles or the antimeridian. Longitude is
    normalised to 0 at the poles and to 180 on the antimeridian, so each point has one representation.
    """
    normalised_lon = f"CASE WHEN abs({latitude}) = 90 THEN 0 WHEN {longitude} = -180 THEN 180 ELSE {longitude} END"
    xy_radius = f"{EARTH_RADIUS_KM}D * cos(radians({latitude}))"
    return F.expr(f"""named_struct(
            'latitude', {latitude}, 'longitude', {normalised_lon},
            'x', {xy_radius} * cos(radians({normalised_lon})),
            'y', {xy_radius} * sin(radians({normalised_lon})),
            'z', {EARTH_RADIUS_KM}D * sin(radians({latitude})))""")


def great_circle_km(a: str, b: str) -> Column:
    """Compute the haversine distance in km between two `point` columns.

    Coordinates are subtracted before conversion to floating point, so symmetric points get identical distances.
    """
    return F.expr(f"""2 * {EARTH_RADIUS_KM}D * asin(sqrt(least(1D,
            pow(sin(radians({a}.latitude - {b}.latitude) / 2), 2)
            + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
              * pow(sin(radians({a}.longitude - {b}.longitude) / 2), 2))))""")


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length, the straight-line distance through the Earth."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
