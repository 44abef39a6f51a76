"""Exact geometric predicates on stored doubles, vectorised with NumPy.

The orientation sign uses the floating-point filter of Shewchuk (1997,
"Adaptive Precision Floating-Point Arithmetic and Fast Robust Geometric
Predicates"): when the rounded determinant is larger than its error bound the
sign is certain; the few uncertain cases are recomputed with exact rationals.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

_EPS = np.finfo(np.float64).eps / 2.0
_CCW_ERRBOUND_A = (3.0 + 16.0 * _EPS) * _EPS
_UNDERFLOW = 1e-290


def _exact_sign(ax, ay, bx, by, cx, cy) -> int:
    fa = (Fraction(ax) - Fraction(cx)) * (Fraction(by) - Fraction(cy))
    fb = (Fraction(ay) - Fraction(cy)) * (Fraction(bx) - Fraction(cx))
    d = fa - fb
    return (d > 0) - (d < 0)


def orient(ax, ay, bx, by, cx, cy) -> np.ndarray:
    """Sign of the turn a -> b -> c: +1 counterclockwise, -1 clockwise, 0 collinear.

    Inputs are broadcastable float arrays of finite values; the result is exact.
    """
    ax, ay, bx, by, cx, cy = np.broadcast_arrays(*(np.asarray(v, dtype=np.float64) for v in (ax, ay, bx, by, cx, cy)))
    with np.errstate(invalid="ignore", over="ignore"):
        left = (ax - cx) * (by - cy)
        right = (ay - cy) * (bx - cx)
        det = left - right
        detsum = np.abs(left) + np.abs(right)
        sign = np.asarray(np.sign(det), dtype=np.int8)
        # Opposite signs (or a zero term) need no bound: the subtraction is then exact in sign.
        same = (left > 0) & (right > 0) | (left < 0) & (right < 0)
        uncertain = same & (np.abs(det) < _CCW_ERRBOUND_A * detsum)
        # A product of nonzero factors that underflows has lost its value, perhaps its sign.
        uncertain |= (np.abs(left) < _UNDERFLOW) & (ax != cx) & (by != cy)
        uncertain |= (np.abs(right) < _UNDERFLOW) & (ay != cy) & (bx != cx)
        uncertain |= ~np.isfinite(det) & np.isfinite(ax) & np.isfinite(ay) & np.isfinite(bx) \
            & np.isfinite(by) & np.isfinite(cx) & np.isfinite(cy)
    idx = np.flatnonzero(uncertain)
    if idx.size:
        flat = sign.reshape(-1)
        fx = [v.reshape(-1) for v in (ax, ay, bx, by, cx, cy)]
        for i in idx:
            flat[i] = _exact_sign(*(float(v[i]) for v in fx))
    return sign


def on_segment(ax, ay, bx, by, px, py) -> np.ndarray:
    """True where p lies on the closed segment a-b (exactly)."""
    o = orient(ax, ay, bx, by, px, py)
    within = (np.minimum(ax, bx) <= px) & (px <= np.maximum(ax, bx)) \
        & (np.minimum(ay, by) <= py) & (py <= np.maximum(ay, by))
    return (o == 0) & within


def point_in_ring(px: float, py: float, ring: np.ndarray) -> int:
    """Location of a point against a closed ring: 1 inside, 0 on the boundary, -1 outside."""
    ax, ay = ring[:-1, 0], ring[:-1, 1]
    bx, by = ring[1:, 0], ring[1:, 1]
    o = orient(ax, ay, bx, by, px, py)
    within = (np.minimum(ax, bx) <= px) & (px <= np.maximum(ax, bx)) \
        & (np.minimum(ay, by) <= py) & (py <= np.maximum(ay, by))
    if np.any((o == 0) & within):
        return 0
    up = (ay <= py) & (by > py)
    down = (by <= py) & (ay > py)
    crossings = np.count_nonzero(up & (o > 0)) + np.count_nonzero(down & (o < 0))
    return 1 if crossings % 2 else -1


def signed_area(ring: np.ndarray) -> float:
    """Shoelace area of a ring given as an (n, 2) array; positive when counterclockwise."""
    if len(ring) < 3:
        return 0.0
    x, y = ring[:, 0], ring[:, 1]
    return float(0.5 * np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]) + 0.5 * (x[-1] * y[0] - x[0] * y[-1]))
