"""Geodesy as Column expressions.

Distances are great-circle metres on a sphere with the WGS-84 equatorial radius, the figure the
alert thresholds were set against.  Everything is built from Spark's math functions, so it stays
in whole-stage code generation and the optimizer can see through it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 equatorial radius in metres.
EARTH_RADIUS_M = 6378137.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    2R * asin(sqrt(sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2))).  The argument of
    asin is capped at 1 so that antipodes give half the circumference; NULL or NaN input gives
    NULL rather than a distance.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    # Spark orders NaN above every number, so test it before capping.
    a = F.when(F.isnan(a), F.lit(None)).when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def equirectangular_m(lat1, lon1, lat2, lon2) -> Column:
    """Flat-earth (equirectangular) distance in metres.

    sqrt((R dphi)^2 + (R dlambda' cos((phi1 + phi2) / 2))^2), where dlambda' is the longitude
    difference brought into [-pi, pi] so the antimeridian is crossed the short way.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dlmb = F.radians(lon2) - F.radians(lon1)
    dlmb = F.pmod(dlmb + F.lit(math.pi), F.lit(2 * math.pi)) - F.lit(math.pi)
    x = dlmb * F.cos((phi1 + phi2) / 2)
    y = phi2 - phi1
    return F.lit(EARTH_RADIUS_M) * F.sqrt(x * x + y * y)


def short_way(degrees: Column) -> Column:
    """A difference of two longitudes, taken the shorter way round."""
    return F.when(degrees > 180, degrees - 360).when(degrees < -180, degrees + 360).otherwise(degrees)


def equirectangular_candidate_radius(threshold_m: float) -> float:
    """Great-circle radius that contains every pair closer than ``threshold_m`` equirectangularly.

    hav(d) <= (dphi^2 + cos^2(phim) dlambda'^2) / 4 = (E / 2R)^2, so d <= 2R asin(E / 2R).
    """
    x = min(1.0, threshold_m / (2 * EARTH_RADIUS_M))
    return 2 * EARTH_RADIUS_M * math.asin(x)


def round_metres(d) -> Column:
    """Distance for output: one decimal, halves away from zero."""
    return F.round(_col(d), 1)


def valid_position(lat="LAT", lon="LON") -> Column:
    """True when both coordinates are present, not NaN and inside [-90, 90] x [-180, 180].

    The 91/181 'no position' placeholder fails this test, as do NULL and NaN.
    """
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def wkt_point(lon="LON", lat="LAT") -> Column:
    """Longitude-first WKT point with 8 decimals, e.g. POINT(179.60000000 -37.50000000).

    NULL when either coordinate is NULL, so map clients skip the row instead of drawing (0, 0).
    """
    lon, lat = _col(lon), _col(lat)
    return F.when(
        lon.isNotNull() & lat.isNotNull(), F.format_string("POINT(%.8f %.8f)", lon, lat)
    )


def unit_sphere_xyz(lat="LAT", lon="LON") -> tuple[Column, Column, Column]:
    """Earth-centred coordinates in metres; the chord between two points never exceeds their arc."""
    phi, lmb = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def z_order(lat="LAT", lon="LON") -> Column:
    """Place of a position along a Z-shaped curve through the whole map.

    Positions that follow each other on the curve lie near each other at sea.  Latitude and longitude
    are cut into 2^24 steps each, and their bits are taken in turn.
    """

    def spread(part: Column) -> Column:
        # Moves bit i to bit 2 i by halving ever smaller groups of bits.
        for shift, mask in ((16, 0xFFFF0000FFFF), (8, 0xFF00FF00FF00FF), (4, 0xF0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            part = part.bitwiseOR(F.shiftleft(part, shift)).bitwiseAND(F.lit(mask))
        return part

    steps = float(1 << 24)
    north = F.least(F.floor((_col(lat) + 90.0) / 180.0 * steps), F.lit(int(steps) - 1)).cast("long")
    east = F.least(F.floor((_col(lon) + 180.0) / 360.0 * steps), F.lit(int(steps) - 1)).cast("long")
    return F.shiftleft(spread(north), 1).bitwiseOR(spread(east))
