"""Exact classification of segment pairs, vectorised over Arrow batches.

For two segments a-b and c-d the result is one of:

* ``NONE``    -- no common point;
* ``TOUCH``   -- exactly one common point that is an endpoint of one of them
                 (returned exactly, as it is a stored vertex);
* ``CROSS``   -- the interiors cross at one point, computed exactly and rounded
                 once, so edges meeting at one point all get the same double;
* ``OVERLAP`` -- collinear with a common piece of positive length (its two
                 endpoints are stored vertices and are returned exactly).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from boundqa.functions.predicates import orient

NONE, TOUCH, CROSS, OVERLAP = 0, 1, 2, 3
KIND_NAMES = {NONE: "none", TOUCH: "touch", CROSS: "cross", OVERLAP: "overlap"}


def _lex_less(ax, ay, bx, by):
    return (ax < bx) | ((ax == bx) & (ay < by))


def _within(ax, ay, bx, by, px, py):
    return (np.minimum(ax, bx) <= px) & (px <= np.maximum(ax, bx)) \
        & (np.minimum(ay, by) <= py) & (py <= np.maximum(ay, by))


def classify(ax, ay, bx, by, cx, cy, dx, dy):
    """Classify segment pairs; returns (kind, px, py, qx, qy) arrays."""
    ax, ay, bx, by, cx, cy, dx, dy = (np.asarray(v, dtype=np.float64) for v in (ax, ay, bx, by, cx, cy, dx, dy))
    n = ax.shape[0]
    o1 = orient(ax, ay, bx, by, cx, cy)
    o2 = orient(ax, ay, bx, by, dx, dy)
    o3 = orient(cx, cy, dx, dy, ax, ay)
    o4 = orient(cx, cy, dx, dy, bx, by)
    kind = np.zeros(n, dtype=np.int8)
    px = np.full(n, np.nan)
    py = np.full(n, np.nan)
    qx = np.full(n, np.nan)
    qy = np.full(n, np.nan)

    cross = (o1 * o2 < 0) & (o3 * o4 < 0)
    for i in np.flatnonzero(cross):
        kind[i] = CROSS
        px[i], py[i] = crossing_point(ax[i], ay[i], bx[i], by[i], cx[i], cy[i], dx[i], dy[i])

    collinear = (o1 == 0) & (o2 == 0) & ~cross
    if collinear.any():
        swap1 = _lex_less(bx, by, ax, ay)
        l1x, l1y = np.where(swap1, bx, ax), np.where(swap1, by, ay)
        h1x, h1y = np.where(swap1, ax, bx), np.where(swap1, ay, by)
        swap2 = _lex_less(dx, dy, cx, cy)
        l2x, l2y = np.where(swap2, dx, cx), np.where(swap2, dy, cy)
        h2x, h2y = np.where(swap2, cx, dx), np.where(swap2, cy, dy)
        take2 = _lex_less(l1x, l1y, l2x, l2y)
        lox, loy = np.where(take2, l2x, l1x), np.where(take2, l2y, l1y)
        take2h = _lex_less(h2x, h2y, h1x, h1y)
        hix, hiy = np.where(take2h, h2x, h1x), np.where(take2h, h2y, h1y)
        longer = collinear & _lex_less(lox, loy, hix, hiy)
        point = collinear & (lox == hix) & (loy == hiy)
        kind[longer] = OVERLAP
        kind[point] = TOUCH
        sel = longer | point
        px[sel], py[sel] = lox[sel], loy[sel]
        qx[longer], qy[longer] = hix[longer], hiy[longer]

    rest = ~cross & ~collinear
    if rest.any():
        cases = [
            (o1 == 0) & _within(ax, ay, bx, by, cx, cy), (o2 == 0) & _within(ax, ay, bx, by, dx, dy),
            (o3 == 0) & _within(cx, cy, dx, dy, ax, ay), (o4 == 0) & _within(cx, cy, dx, dy, bx, by),
        ]
        points = [(cx, cy), (dx, dy), (ax, ay), (bx, by)]
        done = ~rest
        for hit, (sx, sy) in zip(cases, points):
            sel = hit & ~done
            kind[sel] = TOUCH
            px[sel], py[sel] = sx[sel], sy[sel]
            done |= sel
    return kind, px, py, qx, qy


def crossing_point(ax, ay, bx, by, cx, cy, dx, dy) -> tuple[float, float]:
    """Exact intersection of the lines a-b and c-d, rounded to the nearest doubles."""
    ax, ay, bx, by, cx, cy, dx, dy = (Fraction(float(v)) for v in (ax, ay, bx, by, cx, cy, dx, dy))
    rx, ry, sx, sy = bx - ax, by - ay, dx - cx, dy - cy
    t = ((cx - ax) * sy - (cy - ay) * sx) / (rx * sy - ry * sx)
    return float(ax + t * rx), float(ay + t * ry)


def passes_through(tx, ty, ax, ay, bx, by, cx, cy, dx, dy) -> np.ndarray:
    """Whether the path a-t-b goes from one side of the path c-t-d to the other at t.

    Exact, as long as no two of the four directions are the same.
    """
    wide = orient(tx, ty, cx, cy, dx, dy)

    def between(x, y):
        after_c, before_d = orient(tx, ty, cx, cy, x, y) > 0, orient(tx, ty, x, y, dx, dy) > 0
        return np.where(wide > 0, after_c & before_d, np.where(wide < 0, after_c | before_d, after_c))

    return between(ax, ay) != between(bx, by)
