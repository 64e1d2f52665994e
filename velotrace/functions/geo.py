"""Geometry as column expressions: point in polygon, geodesic distance, Web Mercator.

Polygons are carried as edge lists, ``array<struct<x1, y1, x2, y2, ylo, yhi, xlo, xhi>>``
in plain longitude/latitude degrees, so the tests below are built-in Spark
expressions evaluated next to the data, with no Python in the loop.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
# Web Mercator sphere radius in metres (EPSG:3857).
MERCATOR_R = 6378137.0
# Fixed number of Vincenty iterations; short distances converge in three or four.
_VINCENTY_ROUNDS = 8

# Sentinel added for an edge the point lies on, so that boundary points test as outside.
_ON_EDGE = 1 << 20


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ring_edges(rings: Column) -> Column:
    """Edges of all rings of one polygon (``array<array<array<double>>>`` of [x, y]).

    Each ring contributes the segments between consecutive positions; an open ring
    is closed with a segment back to its first position.
    """

    def ring_to_edges(ring: Column) -> Column:
        n = F.size(ring)
        closed = F.when(
            (n > 0) & ((ring[0][0] != ring[n - 1][0]) | (ring[0][1] != ring[n - 1][1])),
            F.concat(ring, F.array(ring[0])),
        ).otherwise(ring)
        m = F.greatest(F.size(closed) - 1, F.lit(0))
        return F.zip_with(F.slice(closed, 1, m), F.slice(closed, 2, m), _edge)

    return F.flatten(F.transform(rings, ring_to_edges))


EDGE_FIELDS = ("x1", "y1", "x2", "y2", "ylo", "yhi", "xlo", "xhi")


def _edge(a: Column, b: Column) -> Column:
    x1, y1, x2, y2 = a[0], a[1], b[0], b[1]
    return F.struct(
        x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"),
        F.least(y1, y2).alias("ylo"), F.greatest(y1, y2).alias("yhi"),
        F.least(x1, x2).alias("xlo"), F.greatest(x1, x2).alias("xhi"),
    )


def strictly_inside(edges: Column, x: Column | str, y: Column | str) -> Column:
    """True when (x, y) is in the interior of the polygon given by its edges.

    Crossings of a ray towards +x are counted over all rings, so holes are
    subtracted; a point on any edge or vertex is outside. A null coordinate is
    outside.
    """
    px, py = _c(x), _c(y)

    def step(acc: Column, e: Column) -> Column:
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return acc + (
            F.when((py < e["ylo"]) | (py > e["yhi"]), F.lit(0))
            .when((cross == 0) & (px >= e["xlo"]) & (px <= e["xhi"]), F.lit(_ON_EDGE))
            .when(((e["y1"] > py) != (e["y2"] > py)) & ((cross > 0) == (e["y2"] > e["y1"])), F.lit(1))
            .otherwise(F.lit(0))
        )

    count = F.aggregate(edges, F.lit(0), step)
    return F.coalesce((count < _ON_EDGE) & (F.pmod(count, F.lit(2)) == 1), F.lit(False))


_GEO_FIELDS = ("L", "su1", "cu1", "su2", "cu2", "lam", "sl", "cl", "sin_s", "cos_s", "sigma", "sin_a",
               "cos2a", "cos2sm")
# Steps of one Vincenty iteration; each computes one level of intermediates from stored fields.
_GEO_PHASES = 6


def geodesic_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Distance in metres along the WGS-84 ellipsoid (Vincenty's inverse method).

    The iteration runs inside one ``aggregate`` whose accumulator stores every
    intermediate value, and each step computes one level of them from the stored
    fields, so no subexpression is evaluated twice. Accurate to well under a
    millimetre at city scale; the fixed iteration count does not converge for
    nearly antipodal points.
    """
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    zero = F.lit(0.0)
    u1 = F.atan((1 - f) * F.tan(F.radians(_c(lat1))))
    u2 = F.atan((1 - f) * F.tan(F.radians(_c(lat2))))
    big_l = F.radians(_c(lon2) - _c(lon1))
    init = F.struct(big_l.alias("L"), F.sin(u1).alias("su1"), F.cos(u1).alias("cu1"), F.sin(u2).alias("su2"),
                    F.cos(u2).alias("cu2"), big_l.alias("lam"), *[zero.alias(n) for n in _GEO_FIELDS[6:]])

    def upd(acc: Column, **changes: Column) -> Column:
        return F.struct(*[(changes[n] if n in changes else acc[n]).alias(n) for n in _GEO_FIELDS])

    def step(acc: Column, i: Column) -> Column:
        phase = F.pmod(i, F.lit(_GEO_PHASES))
        su1, cu1, su2, cu2 = acc["su1"], acc["cu1"], acc["su2"], acc["cu2"]
        sin_s, cos_s, cos2a, c2 = acc["sin_s"], acc["cos_s"], acc["cos2a"], acc["cos2sm"]
        big_c = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        return (
            F.when(phase == 0, upd(acc, sl=F.sin(acc["lam"]), cl=F.cos(acc["lam"])))
            .when(phase == 1, upd(
                acc, sin_s=F.sqrt((cu2 * acc["sl"]) ** 2 + (cu1 * su2 - su1 * cu2 * acc["cl"]) ** 2),
                cos_s=su1 * su2 + cu1 * cu2 * acc["cl"]))
            .when(phase == 2, upd(
                acc, sigma=F.atan2(sin_s, cos_s),
                sin_a=F.when(sin_s == 0, zero).otherwise(cu1 * cu2 * acc["sl"] / F.when(sin_s == 0, 1.0).otherwise(sin_s))))
            .when(phase == 3, upd(acc, cos2a=1 - acc["sin_a"] * acc["sin_a"]))
            .when(phase == 4, upd(acc, cos2sm=F.when(cos2a == 0, zero).otherwise(
                cos_s - 2 * su1 * su2 / F.when(cos2a == 0, 1.0).otherwise(cos2a))))
            .otherwise(upd(acc, lam=acc["L"] + (1 - big_c) * f * acc["sin_a"] * (
                acc["sigma"] + big_c * sin_s * (c2 + big_c * cos_s * (-1 + 2 * c2 * c2)))))
        )

    def finish(acc: Column) -> Column:
        sin_s, cos_s, c2 = acc["sin_s"], acc["cos_s"], acc["cos2sm"]
        u_sq = acc["cos2a"] * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        d_sigma = big_b * sin_s * (c2 + big_b / 4 * (
            cos_s * (-1 + 2 * c2 * c2) - big_b / 6 * c2 * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * c2 * c2)))
        return F.when(sin_s == 0, zero).otherwise(b * big_a * (acc["sigma"] - d_sigma))

    # Full iterations, then the first five steps once more to evaluate the terms at the final lambda.
    steps = F.sequence(F.lit(0), F.lit(_VINCENTY_ROUNDS * _GEO_PHASES + _GEO_PHASES - 2))
    return F.aggregate(steps, init, step, finish)


def with_geodesic_m(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, out: str) -> DataFrame:
    """Add ``out``: ``geodesic_m`` of the two points."""
    return df.withColumn(out, geodesic_m(lat1, lon1, lat2, lon2))


def mercator_x(lon: Column | str) -> Column:
    """Web Mercator easting in metres."""
    return F.lit(MERCATOR_R) * F.radians(_c(lon))


def mercator_y(lat: Column | str) -> Column:
    """Web Mercator northing in metres."""
    y = F.lit(MERCATOR_R) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(_c(lat)) / 2))
    return F.when(_c(lat) == 0, F.lit(0.0)).otherwise(y)
