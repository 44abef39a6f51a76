"""Structure of rings, edges of one feature that meet and rings that lie in others, over Arrow batches of whole features.

Edges are sorted by their least x within their feature, so that each only meets
the following ones up to its greatest x.  A feature with too many points, or with
too many edges above each other or around its rings, is reported as ``crowded`` instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from boundqa.functions.predicates import orient
from boundqa.functions.segments import NONE, TOUCH, classify

# Points looked at together, and the most points and candidate pairs of a feature that is not crowded.
POINTS_AT_ONCE, MOST_POINTS, MOST_PAIRS = 1 << 17, 1 << 20, 1 << 24
PAIRS_AT_ONCE = 1 << 20

_PAIR = [(name, pa.int32()) for name in ("p1", "r1", "k1", "n1", "p2", "r2", "k2", "kind")] + [
    (name, pa.float64()) for name in ("px", "py", "qx", "qy", "ax", "ay", "bx", "by", "cx", "cy", "dx", "dy")]
PAIR_TYPE = ", ".join(f"{name}: {'int' if kind == pa.int32() else 'double'}" for name, kind in _PAIR)
CONTACTS_SCHEMA = ("fid bigint, n_rings int, non_finite boolean, unclosed_ring boolean, too_few_points boolean, "
                   "hole_outside_shell boolean, nested_holes boolean, nested_shells boolean, crowded boolean, "
                   f"pairs array<struct<{PAIR_TYPE}>>")


def unnested(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(list of each element, its number there, the elements) of an array of lists."""
    offsets = lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - (offsets[:-1] - offsets[0])[owner], lists.values[offsets[0]:offsets[-1]]


def each(first: np.ndarray, count: np.ndarray):
    """Arrays (i, j) for every i and the ``count[i]`` numbers j from ``first[i]`` on, a limited number at a time."""
    total = np.cumsum(count)
    start = 0
    while start < len(count):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE, "right")))
        some = count[start:end]
        i = np.repeat(np.arange(start, end), some)
        yield i, first[i] + np.arange(len(i)) - np.repeat(total[start:end] - some - before, some)
        start = end


def above_each_other(feature: np.ndarray, low: np.ndarray, high: np.ndarray, crowded: np.ndarray):
    """Arrays of pairs (i, j) of edges of one feature whose ranges from ``low`` to ``high`` meet; marks crowded features."""
    n = len(feature)
    order = np.lexsort((low, feature))
    owner = feature[order]
    events = np.lexsort((np.repeat([0, 1], n), np.concatenate([low[order], high[order]]), np.tile(owner, 2)))
    begun = np.cumsum(events < n)
    last = np.empty(n, dtype=np.int64)
    last[events[events >= n] - n] = begun[events >= n]
    following = last - np.arange(n) - 1
    crowded |= np.bincount(owner, following, len(crowded)) > MOST_PAIRS
    following[crowded[owner]] = 0
    for i, j in each(np.arange(1, n + 1), following):
        yield order[i], order[j]


class _Rings:
    """Which rings of a feature lie in which others.

    ``feature``, ``part``, ``ring_no``, ``size`` and ``usable`` are given for each
    ring, ``x`` and ``y`` for the vertices of one ring after the other.  Features
    with too many edges around their rings are marked as ``crowded``.
    """

    def __init__(self, feature, part, ring_no, size, usable, x, y, crowded):
        self.feature, self.part, self.ring_no, self.size, self.x, self.y = feature, part, ring_no, size, x, y
        self.first = np.cumsum(size) - size
        filled = np.flatnonzero(size > 0)
        self.box = np.full((4, len(size)), np.nan)
        if len(filled):
            for row, (pick, v) in enumerate(((np.minimum, x), (np.minimum, y), (np.maximum, x), (np.maximum, y))):
                self.box[row, filled] = pick.reduceat(v, self.first[filled])
        rings = np.flatnonzero(usable & (size > 0) & ~crowded[feature] & (np.bincount(feature, minlength=len(crowded))[feature] > 1))
        low, high = self.box[:2], self.box[2:]
        near, work = [np.empty((2, 0), dtype=np.int64)], np.zeros(len(crowded))
        for i, j in above_each_other(feature[rings], low[0, rings], high[0, rings], crowded):
            i, j = rings[i], rings[j]
            meet = (low[1, i] <= high[1, j]) & (low[1, j] <= high[1, i])
            i, j = i[meet], j[meet]
            work += np.bincount(feature[i], size[i] + size[j], len(crowded))
            crowded |= work > MOST_PAIRS
            near.append(np.stack([i, j])[:, ~crowded[feature[i]]])
        i, j = np.concatenate(near, axis=1)
        #: Pairs of a ring and one that may hold it.
        self.pairs = np.concatenate([i, j]), np.concatenate([j, i])

    def probes(self, touched: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A point of each ring: its first vertex that isn't ``touched`` by another ring, or else the middle of its first edge."""
        one = np.minimum(self.first, max(len(self.x) - 1, 0))
        two = np.minimum(one + 1, max(len(self.x) - 1, 0))
        free = np.flatnonzero(~touched)
        ring, at = np.unique(np.repeat(np.arange(len(self.size)), self.size)[free], return_index=True)
        found = []
        for v in (self.x, self.y):
            p = (v[one] + v[two]) / 2 if len(v) else np.full(len(one), np.nan)
            p[ring] = v[free[at]]
            found.append(p)
        return found[0], found[1]

    def inside(self, touched: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a ring and one around it: a ray to the right of its probe crosses that one an odd number of times."""
        px, py = self.probes(touched)
        ring, target = self.pairs
        x0, y0, x1, y1 = self.box[:, target]
        near = ~crowded[self.feature[ring]] & (x0 <= px[ring]) & (px[ring] <= x1) & (y0 <= py[ring]) & (py[ring] <= y1)
        ring, target = ring[near], target[near]
        crossed = np.zeros(len(ring), dtype=np.int64)
        for pair, a in each(self.first[target], self.size[target] - 1):
            level = py[ring[pair]]
            passing = (self.y[a] <= level) != (self.y[a + 1] <= level)
            pair, a = pair[passing], a[passing]
            turn = orient(self.x[a], self.y[a], self.x[a + 1], self.y[a + 1], px[ring[pair]], py[ring[pair]])
            right = np.where(self.y[a + 1] > self.y[a], turn > 0, turn < 0)
            crossed += np.bincount(pair[right], minlength=len(ring))
        odd = crossed % 2 == 1
        return ring[odd], target[odd]

    def misplaced(self, touched: np.ndarray, crowded: np.ndarray) -> list[np.ndarray]:
        """Features with a hole outside its shell, with a hole in another one, and with a polygon in another one."""
        ring, target = self.inside(touched, crowded)
        same, hole, in_hole = self.part[ring] == self.part[target], self.ring_no[ring] > 0, self.ring_no[target] > 0
        outside = self.ring_no > 0
        outside[ring[same & hole & ~in_hole]] = False
        # A shell in the shell of another polygon, but in none of its holes.
        places = self.part.max(initial=0) + 1
        place = ring * places + self.part[target]
        nested = np.setdiff1d(place[~same & ~hole & ~in_hole], place[~same & ~hole & in_hole]) // places
        return [np.bincount(self.feature[rings], minlength=len(crowded)) > 0 for rings in (outside, ring[same & hole & in_hole], nested)]


def contacts(fid: pa.Array, geometry: pa.ListArray) -> pa.RecordBatch:
    """One row per feature: flags on the structure and places of its rings, and the pairs of its edges that meet.

    Neighbours on a ring that only share their common vertex are left out.
    """
    n = len(fid)
    feature, part, polygons = unnested(geometry)
    polygon, ring_no, rings = unnested(polygons)
    feature, part = feature[polygon], part[polygon]
    ring, place, points = unnested(rings)
    x, y = (points.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))

    def has(rings_with):
        return np.bincount(feature[rings_with], minlength=n) > 0

    size = np.bincount(ring, minlength=len(feature))
    finite = np.bincount(ring[~(np.isfinite(x) & np.isfinite(y))], minlength=len(feature)) == 0
    first = np.cumsum(size) - size
    closed = size > 0
    ends = first[closed], (first + size - 1)[closed]
    closed[closed] = (x[ends[0]] == x[ends[1]]) & (y[ends[0]] == y[ends[1]])
    new = place == 0
    new[1:] |= (x[1:] != x[:-1]) | (y[1:] != y[:-1])
    x, y, ring = x[new], y[new], ring[new]
    size = np.bincount(ring, minlength=len(feature))
    crowded = np.bincount(feature, size, n) > MOST_POINTS
    rings = _Rings(feature, part, ring_no, size, finite, x, y, crowded)

    a = np.flatnonzero((ring[1:] == ring[:-1]) & finite[ring[1:]] & ~crowded[feature[ring[1:]]])
    k, ring = a - (np.cumsum(size) - size)[ring[a]], ring[a]
    ax, ay, bx, by = x[a], y[a], x[a + 1], y[a + 1]
    low, high = np.minimum(ay, by), np.maximum(ay, by)
    found = [[np.empty(0, dtype=np.int64)] * 3 + [np.empty(0)] * 4]
    for i, j in above_each_other(feature[ring], np.minimum(ax, bx), np.maximum(ax, bx), crowded):
        near = (low[i] <= high[j]) & (low[j] <= high[i])
        i, j = np.minimum(i[near], j[near]), np.maximum(i[near], j[near])
        # Edges wholly on one side of another's line don't meet, and neighbours on a ring meet elsewhere only on one line.
        turn = orient(ax[i], ay[i], bx[i], by[i], bx[j], by[j])
        after = (ring[i] == ring[j]) & (k[j] - k[i] == 1)
        i, j, turn = (v[~after | (turn == 0)] for v in (i, j, turn))
        near = orient(ax[i], ay[i], bx[i], by[i], ax[j], ay[j]) * turn <= 0
        i, j = i[near], j[near]
        kind, *at = classify(*(v[i] for v in (ax, ay, bx, by)), *(v[j] for v in (ax, ay, bx, by)))
        neighbours = (ring[i] == ring[j]) & ((k[j] - k[i] == 1) | ((k[i] == 0) & (k[j] == size[ring[j]] - 2)))
        met = (kind != NONE) & ~(neighbours & (kind == TOUCH))
        found.append([v[met] for v in (i, j, kind, *at)])
    i, j, kind, *at = (np.concatenate(v) for v in zip(*found))
    touched = np.zeros(len(x), dtype=bool)
    touch = (kind == TOUCH) & (ring[i] != ring[j])
    for vertex in (a[i[touch]], a[i[touch]] + 1, a[j[touch]], a[j[touch]] + 1):
        touched[vertex[(x[vertex] == at[0][touch]) & (y[vertex] == at[1][touch])]] = True
    order = np.argsort(feature[ring[i]], kind="stable")
    i, j, kind, *at = (v[order] for v in (i, j, kind, *at))
    columns = [part[ring[i]], ring_no[ring[i]], k[i], size[ring[i]] - 1, part[ring[j]], ring_no[ring[j]], k[j], kind,
               *at, *(v[i] for v in (ax, ay, bx, by)), *(v[j] for v in (ax, ay, bx, by))]
    pairs = pa.StructArray.from_arrays([pa.array(v).cast(kind) for v, (_, kind) in zip(columns, _PAIR)], [name for name, _ in _PAIR])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(feature[ring[i]], minlength=n))])
    return pa.RecordBatch.from_arrays(
        [fid, pa.array(np.bincount(feature, minlength=n).astype(np.int32)), *(pa.array(v) for v in (
            has(~finite), has(~closed), has(size < 4), *rings.misplaced(touched, crowded), crowded)),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)],
        names=["fid", "n_rings", "non_finite", "unclosed_ring", "too_few_points",
               "hole_outside_shell", "nested_holes", "nested_shells", "crowded", "pairs"])


def points_before(geometry: pa.ListArray) -> np.ndarray:
    """Points that lie before each geometry of an array, and before its end."""
    points = geometry.offsets
    for lists in (geometry.values, geometry.values.values):
        points = lists.offsets.take(points)
    return points.to_numpy()


def contact_batches(batches):
    """``contacts`` of (fid, geometry) batches, a limited number of points at a time."""
    for batch in batches:
        fid, geometry = batch.column("fid"), batch.column("geometry")
        piece = points_before(geometry)[:-1] // POINTS_AT_ONCE
        starts = [0, *np.flatnonzero(np.diff(piece)) + 1, len(fid)] if len(fid) else []
        for start, end in zip(starts, starts[1:]):
            yield contacts(fid[start:end], geometry[start:end])
