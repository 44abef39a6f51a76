"""Boundaries of regions with a winding number of at least 1, over Arrow batches of whole features.

Each segment's winding number comes from a ray to the right of its middle.  A
feature with too many segments, or with too many beside each other, is
reported as ``crowded`` instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from boundqa.functions.contacts import MOST_PAIRS, MOST_POINTS, POINTS_AT_ONCE, each, unnested
from boundqa.functions.predicates import orient

BOUNDARIES_SCHEMA = "fid bigint, crowded boolean, edges array<struct<x1: double, y1: double, x2: double, y2: double>>"


def _passing(owner: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, first, count): of the heights ``at``, sorted by owner, those of its own feature from ``low`` to below ``high`` of each segment."""
    n = len(owner)
    order = np.lexsort((at, owner))
    # Ends come before the heights equal to them.
    events = np.lexsort((np.repeat([1, 0, 0], n), np.concatenate([at, low, high]), np.tile(owner, 3)))
    before = np.empty(3 * n, dtype=np.int64)
    before[events] = np.cumsum(events < n)
    return order, before[n:2 * n], before[2 * n:] - before[n:2 * n]


def boundaries(fid: pa.Array, segments: pa.ListArray) -> pa.RecordBatch:
    """One row per feature with the segments that have the region on one side only, turned to have it on their left."""
    n = len(fid)
    owner, _, values = unnested(segments)
    lox, loy, hix, hiy, net = (values.field(i).to_numpy(zero_copy_only=False) for i in range(5))
    crowded = np.bincount(owner, minlength=n) > MOST_POINTS
    mx, my = (lox + hix) / 2, (loy + hiy) / 2
    order, first, count = _passing(owner, loy, hiy, my)
    crowded |= np.bincount(owner, count, n) > MOST_PAIRS
    count[crowded[owner]] = 0
    right = np.zeros(len(owner))
    for line, k in each(first, count):
        ray = order[k]
        other = line != ray
        line, ray = line[other], ray[other]
        crossed = orient(lox[line], loy[line], hix[line], hiy[line], mx[ray], my[ray]) > 0
        right += np.bincount(ray[crossed], net[line[crossed]], len(right))
    # Winding numbers right of an upright segment, or above a level one.
    level = loy == hiy
    left, right = np.where(level, right, right + net) >= 1, np.where(level, right - net, right) >= 1
    kept = np.flatnonzero((left != right) & ~crowded[owner])
    forward = left[kept]
    ends = [np.where(forward, one[kept], other[kept]) for one, other in ((lox, hix), (loy, hiy), (hix, lox), (hiy, loy))]
    edges = pa.StructArray.from_arrays([pa.array(v) for v in ends], ["x1", "y1", "x2", "y2"])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=n))])
    return pa.RecordBatch.from_arrays(
        [fid, pa.array(crowded), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), edges)], names=["fid", "crowded", "edges"])


def boundary_batches(batches):
    """``boundaries`` of (fid, segments) batches, a limited number of segments at a time."""
    for batch in batches:
        fid, segments = batch.column("fid"), batch.column("segments")
        piece = segments.offsets.to_numpy()[:-1] // POINTS_AT_ONCE
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(fid)] if len(fid) else []
        for start, end in zip(starts, starts[1:]):
            yield boundaries(fid[start:end], segments[start:end])
