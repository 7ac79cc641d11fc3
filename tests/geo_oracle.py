"""Brute-force planar predicates in plain Python, used as an independent reference."""

import json


def polygons(feature_text):
    g = json.loads(feature_text)["geometry"]
    return [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]


def _ring_state(ring, x, y):
    inside, on = False, False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        o = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if o == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            on = True
        if (y1 > y) != (y2 > y) and ((o > 0) if y2 > y1 else (o < 0)):
            inside = not inside
    return inside, on


def on_boundary(polys, x, y):
    return any(_ring_state(r, x, y)[1] for p in polys for r in p)


def holds(polys, x, y):
    if on_boundary(polys, x, y):
        return False
    for p in polys:
        states = [_ring_state(r, x, y)[0] for r in p]
        if states[0] and not any(states[1:]):
            return True
    return False


def ring_area(r):
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(r, r[1:]))) / 2


def area(polys):
    return sum(ring_area(p[0]) - sum(ring_area(h) for h in p[1:]) for p in polys)


def seg_dist(x, y, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((x - x1) * dx + (y - y1) * dy) / l2))
    cx, cy = x1 + t * dx, y1 + t * dy
    return ((x - cx) ** 2 + (y - cy) ** 2) ** 0.5


def distance(polys, x, y):
    if holds(polys, x, y) or on_boundary(polys, x, y):
        return 0.0
    return min(seg_dist(x, y, *a, *b) for p in polys for r in p for a, b in zip(r, r[1:]))
