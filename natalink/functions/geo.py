"""Column expressions for administrative area codes and geographic distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalink.functions.cells import quoted

EARTH_RADIUS_KM = 6371.009


def to_province_code(district_code_col: str) -> Column:
    """Derive the province code by replacing the two-character district suffix with ``00``."""
    code = quoted(district_code_col)
    return F.expr(f"concat(substring({code}, 1, length({code}) - 2), '00')")


def great_circle_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> Column:
    """Compute the great-circle distance in kilometers between two points given in degrees.

    Returns null if a coordinate is null or non-finite, or a latitude is outside [-90, 90]. Longitudes
    wrap around. The arctangent formula is numerically stable for both nearby and antipodal points.
    """
    lat1, lon1, lat2, lon2 = map(quoted, (from_lat, from_lon, to_lat, to_lon))
    phi1 = f"radians({lat1})"
    phi2 = f"radians({lat2})"
    delta_lon = f"radians({lon2} % 360 - {lon1} % 360)"
    east = f"cos({phi2}) * sin({delta_lon})"
    north = f"cos({phi1}) * sin({phi2}) - sin({phi1}) * cos({phi2}) * cos({delta_lon})"
    cos_angle = (
        f"sin({phi1}) * sin({phi2}) + cos({phi1}) * cos({phi2}) * cos({delta_lon})"
    )
    distance = f"{EARTH_RADIUS_KM}D * atan2(hypot({east}, {north}), {cos_angle})"
    return F.expr(
        f"IF(abs({lat1}) <= 90 AND abs({lat2}) <= 90, nanvl({distance}, NULL), NULL)"
    )
