"""Wind and grid arithmetic as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wind_speed(u: Column, v: Column) -> Column:
    """Speed from the eastward and northward components."""
    return F.sqrt(u * u + v * v)


def wind_direction(u: Column, v: Column) -> Column:
    """Direction the wind comes from, in [0, 360); calm gives 270."""
    return F.pmod(F.lit(270.0) - F.degrees(F.atan2(v, u)), F.lit(360.0))


def grid_distance(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Euclidean distance in raw degrees: no great circle, no longitude wrap."""
    return F.sqrt((lat - lat2) * (lat - lat2) + (lon - lon2) * (lon - lon2))
