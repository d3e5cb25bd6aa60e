"""Positions: reproducible jitter for town-level points on the map, and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RADIUS = 0.005
_MANTISSA = 1 << 53


def unit_hash(*cols: Column) -> Column:
    """A value in [0, 1) that depends only on ``cols``: 53 bits of their xxhash64."""
    return (F.xxhash64(*cols).bitwiseAND(F.lit(_MANTISSA - 1)).cast("double")) / float(_MANTISSA)


def jitter(centre: Column, record: Column, seed: int, axis: str, radius: float = DEFAULT_RADIUS) -> Column:
    """``centre`` plus a uniform offset in [-radius, radius), fixed by record, seed and axis."""
    u = unit_hash(record, F.lit(seed), F.lit(axis))
    return centre + (u * 2 - 1) * radius

def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column,
                    radius_km: float = 6371.0) -> Column:
    """Distance between two points in degrees on a sphere (haversine formula)."""
    up = F.sin(F.radians(other_latitude - latitude) / 2)
    along = F.sin(F.radians(other_longitude - longitude) / 2)
    h = up * up + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * along * along
    return 2 * radius_km * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
