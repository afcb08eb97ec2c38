"""Map projections as Column math: transverse Mercator grids, web Mercator and tiles.

The transverse Mercator inverse uses the Krueger series to fourth order in the
third flattening n, accurate to well under a millimetre within thousands of
kilometres of the central meridian, so no projection library is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseclock.config import WEB_MERCATOR_RADIUS, TransverseMercator


def _series(grid: TransverseMercator) -> dict:
    f = 1.0 / grid.inv_f
    n = f / (2.0 - f)
    n2, n3, n4 = n * n, n ** 3, n ** 4
    big_a = grid.a / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0)
    alpha = (n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180,
             13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440,
             61 * n3 / 240 - 103 * n4 / 140,
             49561 * n4 / 161280)
    beta = (n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360,
            n2 / 48 + n3 / 15 - 437 * n4 / 1440,
            17 * n3 / 480 - 37 * n4 / 840,
            4397 * n4 / 161280)
    delta = (2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45,
             7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45,
             56 * n3 / 15 - 136 * n4 / 35,
             4279 * n4 / 630)
    e = 2 * math.sqrt(n) / (1 + n)
    # Northing of the latitude of origin on the central meridian (forward series at lambda = 0).
    phi0 = math.radians(grid.lat0)
    t0 = math.sinh(math.atanh(math.sin(phi0)) - e * math.atanh(e * math.sin(phi0)))
    xi0p = math.atan(t0)
    xi0 = xi0p + sum(alpha[j] * math.sin(2 * (j + 1) * xi0p) for j in range(4))
    return {"A": big_a, "alpha": alpha, "beta": beta, "delta": delta, "e": e, "xi0": xi0}


def grid_to_lonlat(x: Column, y: Column, grid: TransverseMercator) -> tuple[Column, Column]:
    """Grid metres (easting x, northing y) to WGS84-like longitude and latitude in degrees."""
    s = _series(grid)
    k0a = grid.scale * s["A"]
    xi = (y - grid.false_northing) / k0a + s["xi0"]
    eta = (x - grid.false_easting) / k0a
    xip, etap = xi, eta
    for j, b in enumerate(s["beta"], start=1):
        xip = xip - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        etap = etap - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xip) / F.cosh(etap))
    phi = chi
    for j, d in enumerate(s["delta"], start=1):
        phi = phi + d * F.sin(2 * j * chi)
    lam = F.atan2(F.sinh(etap), F.cos(xip))
    return F.lit(grid.lon0) + F.degrees(lam), F.degrees(phi)


def lonlat_to_grid(lon: Column, lat: Column, grid: TransverseMercator) -> tuple[Column, Column]:
    """Forward projection, the inverse of grid_to_lonlat (for round trips and fixtures)."""
    s = _series(grid)
    e = s["e"]
    phi = F.radians(lat)
    lam = F.radians(lon - grid.lon0)
    t = F.sinh(F.atanh(F.sin(phi)) - e * F.atanh(e * F.sin(phi)))
    xip = F.atan2(t, F.cos(lam))
    etap = F.atanh(F.sin(lam) / F.sqrt(1 + t * t))
    xi, eta = xip, etap
    for j, a in enumerate(s["alpha"], start=1):
        xi = xi + a * F.sin(2 * j * xip) * F.cosh(2 * j * etap)
        eta = eta + a * F.cos(2 * j * xip) * F.sinh(2 * j * etap)
    k0a = grid.scale * s["A"]
    return grid.false_easting + k0a * eta, grid.false_northing + k0a * (xi - s["xi0"])


def to_web_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Degrees to EPSG:3857 metres."""
    r = WEB_MERCATOR_RADIUS
    return F.lit(r) * F.radians(lon), F.lit(r) * F.asinh(F.tan(F.radians(lat)))


def from_web_mercator(x: Column, y: Column) -> tuple[Column, Column]:
    """EPSG:3857 metres to degrees."""
    r = WEB_MERCATOR_RADIUS
    return F.degrees(x / r), F.degrees(F.atan(F.sinh(y / r)))


def tile_xy(lon: Column, lat: Column, zoom: int) -> tuple[Column, Column]:
    """Slippy-map tile of a point at ``zoom``."""
    n = float(2 ** zoom)
    x = F.floor(F.lit(n) * (lon + 180.0) / 360.0).cast("int")
    y = F.floor(F.lit(n) * (1.0 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2.0).cast("int")
    return x, y


def tile_corner(x: Column, y: Column, zoom: int) -> tuple[Column, Column]:
    """North-west corner (lon, lat) of a tile."""
    n = float(2 ** zoom)
    lon = x / n * 360.0 - 180.0
    lat = F.degrees(F.atan(F.sinh(math.pi * (1 - 2 * y / n))))
    return lon, lat


def map_vertices(coords: Column, fn) -> Column:
    """Apply ``fn(vertex) -> struct`` to every vertex of (part, ring, vertex) nested coordinates."""
    return F.transform(coords, lambda part: F.transform(part, lambda ring: F.transform(ring, fn)))


def tiles_covering(spark, lon_min: float, lat_min: float, lon_max: float, lat_max: float, zoom: int):
    """Every tile (x, y) at ``zoom`` that covers part of a lon/lat box, as a DataFrame."""
    def tile(lon: float, lat: float) -> tuple[int, int]:
        n = 2 ** zoom
        x = int(math.floor(n * (lon + 180.0) / 360.0))
        y = int(math.floor(n * (1.0 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2.0))
        return x, y
    x0, y0 = tile(lon_min, lat_max)
    x1, y1 = tile(lon_max, lat_min)
    return (spark.range(1).select(F.explode(F.sequence(F.lit(x0), F.lit(x1))).alias("x"))
            .select("x", F.explode(F.sequence(F.lit(y0), F.lit(y1))).alias("y")))
