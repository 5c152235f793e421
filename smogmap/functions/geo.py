"""Transverse Mercator projection and map-cell keys as column arithmetic.

The projection uses the Krueger series to fourth order in the third
flattening n, which is accurate to well below a micrometre within a few
hundred kilometres of the central meridian.  All of it is plain Spark math
functions, so it stays in generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM zone 32N: semi-major axis (m), inverse flattening,
# central meridian (degrees east), scale on the central meridian, false easting (m).
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
UTM32_LON0 = 9.0
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING = 0.0

# The local network frame of the data: metre coordinates x, y are offsets from
# this UTM easting and northing.
NETWORK_OFFSET_E = 440000.0
NETWORK_OFFSET_N = 5560000.0


class TransverseMercator:
    """Series coefficients of one ellipsoid and projection set-up."""

    def __init__(self, a=WGS84_A, inv_f=WGS84_INV_F, lon0=UTM32_LON0, k0=UTM_K0,
                 false_easting=UTM_FALSE_EASTING, false_northing=UTM_FALSE_NORTHING):
        f = 1.0 / inv_f
        n = f / (2.0 - f)
        self.n = n
        self.lon0 = lon0
        self.k0 = k0
        self.e0 = false_easting
        self.n0 = false_northing
        self.rect = a / (1.0 + n) * (1.0 + n ** 2 / 4.0 + n ** 4 / 64.0)
        self.ecc = 2.0 * math.sqrt(n) / (1.0 + n)
        n2, n3, n4 = n * n, n ** 3, n ** 4
        self.alpha = [
            n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180,
            13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440,
            61 * n3 / 240 - 103 * n4 / 140,
            49561 * n4 / 161280,
        ]
        self.beta = [
            n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360,
            n2 / 48 + n3 / 15 - 437 * n4 / 1440,
            17 * n3 / 480 - 37 * n4 / 840,
            4397 * n4 / 161280,
        ]
        self.delta = [
            2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45,
            7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45,
            56 * n3 / 15 - 136 * n4 / 35,
            4279 * n4 / 630,
        ]

    def to_lonlat(self, easting: Column, northing: Column) -> tuple[Column, Column]:
        """(lng, lat) in degrees of projected easting and northing in metres."""
        scale = self.k0 * self.rect
        xi = (northing - F.lit(self.n0)) / scale
        eta = (easting - F.lit(self.e0)) / scale
        xi_p = xi
        eta_p = eta
        for j, b in enumerate(self.beta, start=1):
            xi_p = xi_p - F.lit(b) * F.sin(xi * (2 * j)) * F.cosh(eta * (2 * j))
            eta_p = eta_p - F.lit(b) * F.cos(xi * (2 * j)) * F.sinh(eta * (2 * j))
        chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
        lat = chi
        for j, d in enumerate(self.delta, start=1):
            lat = lat + F.lit(d) * F.sin(chi * (2 * j))
        lng = F.lit(self.lon0) + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
        return lng, F.degrees(lat)

    def to_projected(self, lng: Column, lat: Column) -> tuple[Column, Column]:
        """(easting, northing) in metres of longitude and latitude in degrees."""
        phi = F.radians(lat)
        dlam = F.radians(lng - F.lit(self.lon0))
        s = F.sin(phi)
        t = F.sinh(F.atanh(s) - F.lit(self.ecc) * F.atanh(F.lit(self.ecc) * s))
        xi_p = F.atan2(t, F.cos(dlam))
        eta_p = F.atanh(F.sin(dlam) / F.sqrt(t * t + 1.0))
        xi = xi_p
        eta = eta_p
        for j, a in enumerate(self.alpha, start=1):
            xi = xi + F.lit(a) * F.sin(xi_p * (2 * j)) * F.cosh(eta_p * (2 * j))
            eta = eta + F.lit(a) * F.cos(xi_p * (2 * j)) * F.sinh(eta_p * (2 * j))
        scale = self.k0 * self.rect
        return F.lit(self.e0) + eta * scale, F.lit(self.n0) + xi * scale


UTM32 = TransverseMercator()


def network_to_lonlat(x: Column, y: Column, proj: TransverseMercator = UTM32) -> tuple[Column, Column]:
    """(lng, lat) of a point given in the network's local metre frame."""
    return proj.to_lonlat(x + F.lit(NETWORK_OFFSET_E), y + F.lit(NETWORK_OFFSET_N))


def lonlat_to_network(lng: Column, lat: Column, proj: TransverseMercator = UTM32) -> tuple[Column, Column]:
    """(x, y) in the network's local metre frame of a longitude and latitude."""
    e, n = proj.to_projected(lng, lat)
    return e - F.lit(NETWORK_OFFSET_E), n - F.lit(NETWORK_OFFSET_N)


def grid_cell(coord: Column, decimals: int) -> Column:
    """Integer cell key: the coordinate times 10^decimals, rounded half to even.

    Keys are integers so joins and groupings never compare rounded doubles.
    """
    return F.rint(coord * float(10 ** decimals)).cast("long")
