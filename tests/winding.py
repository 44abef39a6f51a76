"""Brute-force area of the region whose summed winding number is at least 1.

Rings are first oriented as the repair rule says (shells to positive signed
area, holes to negative, zero-area rings unchanged).  The plane is cut into
vertical strips at every vertex and every crossing of two edges; inside a strip
no edges cross, so between consecutive edges (sorted at the strip's middle)
the winding number is constant and each piece is a trapezoid of known area.
"""

from __future__ import annotations

import math


def _area(ring):
    return 0.5 * sum(ring[i][0] * ring[i + 1][1] - ring[i + 1][0] * ring[i][1] for i in range(len(ring) - 1))


def oriented_edges(geometry):
    edges = []
    for poly in geometry:
        for k, ring in enumerate(poly):
            pts = [p for p in ring if math.isfinite(p[0]) and math.isfinite(p[1])]
            if not pts:
                continue
            if pts[0] != pts[-1]:
                pts = pts + [pts[0]]
            a = _area(pts)
            if (k == 0 and a < 0) or (k > 0 and a > 0):
                pts = pts[::-1]
            edges += [(pts[i], pts[i + 1]) for i in range(len(pts) - 1) if pts[i] != pts[i + 1]]
    return edges


def winding_area(geometry) -> float:
    edges = oriented_edges(geometry)
    xs = {p[0] for e in edges for p in e}
    for i, (a, b) in enumerate(edges):
        for c, d in edges[i + 1:]:
            den = (b[0] - a[0]) * (d[1] - c[1]) - (b[1] - a[1]) * (d[0] - c[0])
            if den == 0:
                continue
            t = ((c[0] - a[0]) * (d[1] - c[1]) - (c[1] - a[1]) * (d[0] - c[0])) / den
            u = ((c[0] - a[0]) * (b[1] - a[1]) - (c[1] - a[1]) * (b[0] - a[0])) / den
            if 0 <= t <= 1 and 0 <= u <= 1:
                xs.add(a[0] + t * (b[0] - a[0]))
    xs = sorted(xs)
    total = 0.0
    for x0, x1 in zip(xs, xs[1:]):
        xm = (x0 + x1) / 2
        crossing = []
        for a, b in edges:
            if min(a[0], b[0]) < xm < max(a[0], b[0]):
                y = a[1] + (xm - a[0]) * (b[1] - a[1]) / (b[0] - a[0])
                crossing.append((y, 1 if b[0] < a[0] else -1))
        crossing.sort()
        above = sum(c for _, c in crossing)
        for (y0, c0), (y1, _) in zip(crossing, crossing[1:]):
            above -= c0
            if above >= 1:
                total += (x1 - x0) * (y1 - y0)
    return total
