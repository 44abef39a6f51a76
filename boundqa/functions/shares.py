"""Areas that the polygons of one layer share, over Arrow batches of whole layers.

They are the same sums over pairs of edges as in ``boundqa.operators.overlay``.
A layer with too many points, or with too many edges above each other, is
reported as ``crowded`` instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boundqa.functions.contacts import MOST_PAIRS, MOST_POINTS, PAIRS_AT_ONCE, POINTS_AT_ONCE, above_each_other, each, points_before, unnested

SHARES_SCHEMA = ("release string, rel_path string, crowded boolean, a_idx int, b_idx int, "
                 "a_area double, b_area double, shared double")


@dataclass
class Strips:
    """Edges from ``x1`` to ``x2``, with heights ``h1`` and ``h2`` there; ``sign`` is 1 with the polygon below, -1 with it above."""

    owner: np.ndarray
    x1: np.ndarray
    x2: np.ndarray
    h1: np.ndarray
    h2: np.ndarray
    sign: np.ndarray

    def take(self, rows: np.ndarray) -> Strips:
        return Strips(*(v[rows] for v in vars(self).values()))

    def height(self, rows: np.ndarray, x: np.ndarray) -> np.ndarray:
        x1, x2, h1, h2 = (v[rows] for v in (self.x1, self.x2, self.h1, self.h2))
        return np.where(x == x1, h1, np.where(x == x2, h2, h1 + (h2 - h1) * ((x - x1) / (x2 - x1))))


def _starting_within(one: Strips, other: Strips, also_at_start: bool) -> tuple[np.ndarray, np.ndarray]:
    """(first, count) of the strips of ``other``, sorted by owner and x1, that start within each strip of ``one``."""
    n, m = len(other.x1), len(one.x1)
    kind = np.repeat([1, 0 if also_at_start else 2, 0], [n, m, m])
    order = np.lexsort((kind, np.concatenate([other.x1, one.x1, one.x2]), np.concatenate([other.owner, one.owner, one.owner])))
    before = np.empty(len(order), dtype=np.int64)
    before[order] = np.cumsum(order < n)
    return before[n:n + m], before[n + m:] - before[n:n + m]


class Layers:
    """Polygons of some layers: ``layer`` numbers them for each of the valid geometries."""

    def __init__(self, layer: np.ndarray, geometry: pa.ListArray):
        n = len(layer)
        feature, _, polygons = unnested(geometry)
        polygon, ring_no, rings = unnested(polygons)
        ring, _, points = unnested(rings)
        feature = feature[polygon]
        x, y = (points.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        self.layer, self.crowded = layer, np.zeros(layer.max(initial=-1) + 1, dtype=bool)
        #: Least x and y, greatest x and y of each feature.
        self.box = np.full((4, n), np.nan)
        filled, at = np.unique(feature[ring], return_index=True)
        if len(at):
            for row, (pick, v) in enumerate(((np.minimum, x), (np.minimum, y), (np.maximum, x), (np.maximum, y))):
                self.box[row, filled] = pick.reduceat(v, at)
        a = np.flatnonzero((ring[1:] == ring[:-1]) & (x[1:] != x[:-1]))
        ring, owner = ring[a], feature[ring[a]]
        # Areas are summed near the shape, so none is lost to rounding.
        strip = (x[a] - x[a + 1]) * ((y[a] - self.box[1, owner]) + (y[a + 1] - self.box[1, owner])) / 2
        area = np.bincount(ring, strip, len(feature))
        turned = np.where(ring_no == 0, area < 0, area > 0)
        self.area = np.bincount(feature, np.where(turned, -area, area), n)
        right = x[a] < x[a + 1]
        one, two = np.where(right, a, a + 1), np.where(right, a + 1, a)
        self.edges = Strips(owner, x[one], x[two], y[one], y[two], np.where(right != turned[ring], -1.0, 1.0))
        self.count = np.bincount(owner, minlength=n)
        self.first = np.cumsum(self.count) - self.count

    def shares(self):
        """Arrays (i, j, shared) of pairs of features of one layer whose boxes overlap; marks crowded layers."""
        x0, y0, x1, y1 = self.box
        filled = np.flatnonzero(self.count > 0)
        work = np.zeros(len(self.crowded))
        for i, j in above_each_other(self.layer[filled], x0[filled], x1[filled], self.crowded):
            i, j = filled[i], filled[j]
            met = (x0[i] < x1[j]) & (x0[j] < x1[i]) & (y0[i] < y1[j]) & (y0[j] < y1[i])
            i, j = i[met], j[met]
            edges = self.count[i] + self.count[j]
            work += np.bincount(self.layer[i], edges, len(work))
            self.crowded |= work > MOST_PAIRS
            open_ = ~self.crowded[self.layer[i]]
            i, j, edges = i[open_], j[open_], edges[open_]
            piece = np.cumsum(edges) // PAIRS_AT_ONCE
            for some in np.split(np.arange(len(i)), np.flatnonzero(np.diff(piece)) + 1):
                yield i[some], j[some], self._shared(i[some], j[some], work)

    def _above(self, feature: np.ndarray, low: np.ndarray, high: np.ndarray, base: np.ndarray) -> Strips:
        """The edges of each feature as strips above ``base``, owned by the feature's place in the list and sorted by it and x1."""
        count = self.count[feature]
        pair = np.repeat(np.arange(len(feature)), count)
        k = np.arange(len(pair)) + (self.first[feature] - np.cumsum(count) + count)[pair]
        e = self.edges
        near = (e.x2[k] > low[pair]) & (e.x1[k] < high[pair]) & (np.maximum(e.h1[k], e.h2[k]) > base[pair])
        pair, e = pair[near], e.take(k[near])
        h1, h2 = e.h1 - base[pair], e.h2 - base[pair]
        # Where an edge dips below the base, the strip starts at the crossing.
        with np.errstate(divide="ignore", invalid="ignore"):
            crossing = e.x1 + (e.x2 - e.x1) * (h1 / (h1 - h2))
        cut = Strips(pair, np.where(h1 < 0, crossing, e.x1), np.where(h2 < 0, crossing, e.x2), np.maximum(h1, 0), np.maximum(h2, 0), e.sign)
        cut = cut.take(np.flatnonzero(cut.x1 < cut.x2))
        return cut.take(np.lexsort((cut.x1, cut.owner)))

    def _shared(self, i: np.ndarray, j: np.ndarray, work: np.ndarray) -> np.ndarray:
        """The area that the features i and j of each pair have in common."""
        low, high = np.maximum(self.box[0, i], self.box[0, j]), np.minimum(self.box[2, i], self.box[2, j])
        base = np.maximum(self.box[1, i], self.box[1, j])
        sides = [self._above(f, low, high, base) for f in (i, j)]
        total = np.zeros(len(i))
        for l, r, also_at_start in ((*sides, True), (*sides[::-1], False)):
            first, count = _starting_within(l, r, also_at_start)
            layer = self.layer[i[l.owner]]
            work += np.bincount(layer, count, len(work))
            self.crowded |= work > MOST_PAIRS
            count[self.crowded[layer]] = 0
            for a, b in each(first, count):
                pair = l.owner[a]
                start = np.maximum(np.maximum(l.x1[a], r.x1[b]), low[pair])
                end = np.minimum(np.minimum(l.x2[a], r.x2[b]), high[pair])
                wide = start < end
                a, b, pair, start, end = a[wide], b[wide], pair[wide], start[wide], end[wide]
                l1, l2, r1, r2 = l.height(a, start), l.height(a, end), r.height(b, start), r.height(b, end)
                d1, d2 = l1 - r1, l2 - r2
                m1, m2 = np.minimum(l1, r1), np.minimum(l2, r2)
                # The lower of two lines is straight, or has a bend where they cross.
                with np.errstate(invalid="ignore"):
                    t = np.abs(d1) / (np.abs(d1) + np.abs(d2))
                bend = l1 + t * (l2 - l1)
                height = np.where((d1 > 0) & (d2 < 0) | (d1 < 0) & (d2 > 0), (t * m1 + (1 - t) * m2 + bend) / 2, (m1 + m2) / 2)
                total += np.bincount(pair, l.sign[a] * r.sign[b] * (end - start) * height, len(total))
        return total


def _rows(release: pa.Array, rel_path: pa.Array, columns: list) -> pa.RecordBatch:
    names = ["release", "rel_path", "crowded", "a_idx", "b_idx", "a_area", "b_area", "shared"]
    kinds = [pa.bool_(), pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([release, rel_path, *(pa.array(v, kind) for v, kind in zip(columns, kinds))], names=names)


def _crowded(release: pa.Array, rel_path: pa.Array) -> pa.RecordBatch:
    return _rows(release, rel_path, [[True] * len(release)] + [[None] * len(release)] * 5)


def _shares(layers: list[pa.RecordBatch]):
    """Pairs of features that share area, and the crowded ones, of whole layers."""
    table = pa.concat_batches([b for layer in layers for b in layer])
    sizes = [sum(len(b) for b in layer) for layer in layers]
    found = Layers(np.repeat(np.arange(len(layers)), sizes), table.column("geometry"))
    pairs = [np.empty(0, dtype=np.int64)] * 2 + [np.empty(0)]
    pairs = [np.concatenate(v) for v in zip(pairs, *found.shares())]
    i, j, shared = (v[~found.crowded[found.layer[pairs[0]]] & (pairs[2] > 0)] for v in pairs)
    names = [table.column(c) for c in ("release", "rel_path")]
    idx = table.column("feature_idx").to_numpy(zero_copy_only=False)
    yield _rows(*(v.take(pa.array(i)) for v in names), [np.zeros(len(i), dtype=bool), idx[i], idx[j], found.area[i], found.area[j], shared])
    full = pa.array((np.cumsum(sizes) - 1)[found.crowded])
    if len(full):
        yield _crowded(*(v.take(full) for v in names))


def share_batches(batches):
    """Shared areas from (release, rel_path, feature_idx, geometry) batches in which the features of a layer follow each other."""
    done, layer, points, waiting, last = [], [], 0, 0, None
    for batch in batches:
        if not len(batch):
            continue
        release, rel_path = batch.column("release"), batch.column("rel_path")
        before = points_before(batch.column("geometry"))
        new = pc.or_(pc.not_equal(release[1:], release[:-1]), pc.not_equal(rel_path[1:], rel_path[:-1])).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(new) + 1).tolist(), len(batch)]
        for start, end in zip(starts, starts[1:]):
            key = release[start].as_py(), rel_path[start].as_py()
            if key != last:
                if layer:
                    done.append(layer)
                    waiting += points
                if waiting >= POINTS_AT_ONCE:
                    yield from _shares(done)
                    done, waiting = [], 0
                layer, points, last = [], 0, key
            elif points > MOST_POINTS:
                continue
            points += int(before[end] - before[start])
            layer.append(batch[start:end])
            if points > MOST_POINTS:
                yield _crowded(release[start:start + 1], rel_path[start:start + 1])
                layer = []
    if layer:
        done.append(layer)
    if done:
        yield from _shares(done)
