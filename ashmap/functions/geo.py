"""Geodesy and map-tile expressions, all built from Spark SQL functions (whole-stage codegen)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Kilometres per degree of latitude on the sphere above (2 * pi * 6371 / 360 = 111.19...).
KM_PER_DEGREE = 2 * math.pi * EARTH_RADIUS_KM / 360.0

# Match tiers: (name, max distance km, max gap hours), best first.
TIER_LIMITS = (("high", 1.0, 2.0), ("medium", 2.0, 6.0))
TIER_RANK = {"high": 0, "medium": 1, "low": 2}


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km: 2R atan2(sqrt(a), sqrt(1-a)), a clamped to [0, 1]."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def gap_hours(t1: Column, t2: Column) -> Column:
    """Absolute time difference in fractional hours."""
    return F.abs(F.unix_micros(t1) - F.unix_micros(t2)) / F.lit(3.6e9)


def match_tier(distance_km: Column, gap_h: Column) -> Column:
    """'high' within 1 km and 2 h, else 'medium' within 2 km and 6 h, else 'low' (unrounded)."""
    (hi, hi_km, hi_h), (md, md_km, md_h) = TIER_LIMITS
    return (F.when((distance_km <= hi_km) & (gap_h <= hi_h), F.lit(hi))
            .when((distance_km <= md_km) & (gap_h <= md_h), F.lit(md))
            .otherwise(F.lit("low")))


def tier_rank(tier: Column) -> Column:
    return (F.when(tier == "high", F.lit(0)).when(tier == "medium", F.lit(1))
            .when(tier == "low", F.lit(2)))


def grid_tenth(value: Column) -> Column:
    """Snap to 0.1 degree by truncating toward zero (-48.37 -> -48.3)."""
    tenths = value * 10
    return (tenths - tenths % 1 + 0.0) / F.lit(10.0)


def tile_x(lon: Column, zoom: Column) -> Column:
    """Web Mercator tile column: floor((lon + 180) / 360 * 2^zoom)."""
    n = F.pow(F.lit(2.0), zoom)
    return F.floor((lon + 180.0) / 360.0 * n).cast("int")


def tile_y(lat: Column, zoom: Column) -> Column:
    """Web Mercator tile row: floor((1 - asinh(tan(lat)) / pi) / 2 * 2^zoom)."""
    n = F.pow(F.lit(2.0), zoom)
    return F.floor((F.lit(1.0) - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2.0 * n).cast("int")


def tile_corner_lon(x: Column, zoom: Column) -> Column:
    """Longitude of the west edge of tile column x."""
    return x / F.pow(F.lit(2.0), zoom) * 360.0 - 180.0


def tile_corner_lat(y: Column, zoom: Column) -> Column:
    """Latitude of the north edge of tile row y: degrees(atan(sinh(pi (1 - 2y/n))))."""
    n = F.pow(F.lit(2.0), zoom)
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - 2.0 * y / n))))


def _every_third_bit(value: Column) -> Column:
    """The low 21 bits of a number, two places apart."""
    out = value.bitwiseAND(F.lit((1 << 21) - 1))
    for shift, mask in ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
        out = out.bitwiseOR(F.shiftleft(out, shift)).bitwiseAND(F.lit(mask))
    return out


def place_order(at: Column, lat: Column, lon: Column) -> Column:
    """Place on a space-filling (Morton) curve: rows near in time, latitude and longitude stand near each other.

    A day weighs as much as 0.1 degree. Missing values count as 0.
    """
    cells = (F.floor(F.unix_micros(at) / F.lit(86_400_000_000 // 64)), F.floor((lat + 90) * 640), F.floor((lon + 180) * 640))
    bits = [_every_third_bit(F.coalesce(c.cast("long"), F.lit(0).cast("long"))) for c in cells]
    return F.shiftleft(bits[0], 2).bitwiseOR(F.shiftleft(bits[1], 1)).bitwiseOR(bits[2])
