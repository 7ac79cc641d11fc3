"""Planar geometry as Column expressions, usable inside higher-order functions.

Points and segment end points are plain double columns, longitude as x and
latitude as y. Every predicate reduces to comparisons and the sign of the
orientation determinant, so a point on a vertex or on an axis-parallel edge is
judged exactly. Ray casting uses the half-open rule on the edge's y-range, so
a ray through a vertex is counted once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def orientation(x1: Column, y1: Column, x2: Column, y2: Column,
                px: Column, py: Column) -> Column:
    """Twice the signed area of (A, B, P): > 0 when P is left of A->B, 0 when collinear."""
    return (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)


def in_box(x1, y1, x2, y2, px, py) -> Column:
    return ((px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
            & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2)))


def on_segment(e: Column, px: Column, py: Column) -> Column:
    """P lies on the closed segment ``e`` (a struct of x1, y1, x2, y2)."""
    x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
    return in_box(x1, y1, x2, y2, px, py) & (orientation(x1, y1, x2, y2, px, py) == 0)


def ray_crosses(e: Column, px: Column, py: Column) -> Column:
    """A ray from P towards +x crosses ``e`` (half-open in y; P assumed off the edge)."""
    x1, y1, x2, y2 = e["x1"], e["y1"], e["x2"], e["y2"]
    straddles = (y1 > py) != (y2 > py)
    side = orientation(x1, y1, x2, y2, px, py)
    return straddles & F.when(y2 > y1, side > 0).otherwise(side < 0)


def ring_parity(edges: Column, px: Column, py: Column) -> Column:
    """True when P is inside the ring formed by ``edges`` (even-odd rule)."""
    return F.aggregate(edges, F.lit(False), lambda acc, e: acc != ray_crosses(e, px, py))


def on_any_ring(rings: Column, px: Column, py: Column) -> Column:
    return F.exists(rings, lambda r: F.exists(r["edges"], lambda e: on_segment(e, px, py)))


def inside_rings(rings: Column, px: Column, py: Column) -> Column:
    """Strictly inside: inside an outer ring and outside that polygon's holes, off every ring.

    ``rings`` is an array of ``struct(poly, hole, edges)``; a ring missing from
    the array is one the ray from P cannot cross, so P is outside it.
    """
    def polygon_holds(r):
        holes_hit = F.exists(rings, lambda h: h["hole"] & (h["poly"] == r["poly"])
                             & ring_parity(h["edges"], px, py))
        return (~r["hole"]) & ring_parity(r["edges"], px, py) & ~holes_hit

    return ~on_any_ring(rings, px, py) & F.exists(rings, polygon_holds)
