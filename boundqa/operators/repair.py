"""Repairing invalid polygons by the winding rule, as a zero-width buffer does.

Steps, all over the edge table of the invalid features:

1. Rings drop non-finite vertices and consecutive repeats, are closed, and are
   oriented: shells to positive signed area, holes to negative; rings of zero
   signed area keep their stored direction.
2. Edges are split at every point where they meet another edge (the same
   search as in the validity check), and equal pieces are merged
   into one segment with a net direction count.
3. The winding number next to each segment comes from a ray cast from its
   midpoint, in Arrow batches of whole features; very large ones are spread
   over tasks by a join with the segments near its height.  A segment is kept, directed with the region on its left, when the region
   "winding number >= 1" lies on exactly one of its sides.
4. Kept segments are chained into rings per feature, holes are placed in their
   shells, and the area is the shoelace sum over kept segments.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boundqa.functions import geometry as G
from boundqa.functions.predicates import point_in_ring, signed_area
from boundqa.functions.segments import OVERLAP
from boundqa.functions.windings import BOUNDARIES_SCHEMA, boundary_batches
from boundqa.operators import geometry as GV
from boundqa.session import materialize, ship_package
from boundqa.sources.archives import GEOMETRY_TYPE, geometry_array


def _oriented(pts: Column, hole: Column) -> Column:
    """A ring finite, without repeats, closed, and positive as a shell or negative as a hole."""
    def closed(d):
        last = F.get(d, F.size(d) - 1)
        return F.when((F.size(d) >= 1) & ~G.same_point(F.get(d, 0), last), F.concat(d, F.array(F.get(d, 0)))).otherwise(d)

    def turned(ring):
        area = G.ring_area(ring)
        return F.when(F.when(hole, area > 0).otherwise(area < 0), F.reverse(ring)).otherwise(ring)

    finite = F.filter(pts, G.finite_point)
    return G.applied(G.applied(G.applied(finite, G.drop_repeats), closed), turned)


def oriented_geometry(geometry: str) -> Column:
    """A geometry with finite, de-duplicated, closed rings, shells positive and holes negative."""
    return F.transform(geometry, lambda polygon: F.transform(polygon, lambda ring, i: _oriented(ring, i > 0)))


def oriented(features: DataFrame) -> DataFrame:
    """(fid, geometry) with oriented rings."""
    return materialize(features.filter(F.col("geometry").isNotNull()).select("fid", oriented_geometry("geometry").alias("geometry")))


def rings_of(shapes: DataFrame) -> DataFrame:
    """The rings of ``oriented`` features, one row each."""
    return shapes.select("fid", F.posexplode("geometry").alias("part", "polygon")).select(
        "fid", "part", F.posexplode("polygon").alias("ring", "clean")).withColumn("finite", F.lit(True))


def oriented_rings(features: DataFrame) -> DataFrame:
    """Finite, de-duplicated, closed rings, shells positive and holes negative."""
    return rings_of(oriented(features))


def meeting_edges(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges of the oriented rings, pairs of them that meet within a feature)."""
    shapes = oriented(features)
    return GV.edge_rows(rings_of(shapes)), GV.contacts(shapes)[1]


def _split_points(pairs: DataFrame) -> DataFrame:
    """Points strictly inside an edge where another edge meets it."""
    pts = F.when(F.col("kind") == OVERLAP, F.array(
        F.struct(F.col("px").alias("x"), F.col("py").alias("y")),
        F.struct(F.col("qx").alias("x"), F.col("qy").alias("y")))
    ).otherwise(F.array(F.struct(F.col("px").alias("x"), F.col("py").alias("y"))))
    first = pairs.select("fid", F.col("p1").alias("part"), F.col("r1").alias("ring"), F.col("k1").alias("k"),
                         "ax", "ay", "bx", "by", F.explode(pts).alias("s"))
    second = pairs.select("fid", F.col("p2").alias("part"), F.col("r2").alias("ring"), F.col("k2").alias("k"),
                          F.col("cx").alias("ax"), F.col("cy").alias("ay"), F.col("dx").alias("bx"),
                          F.col("dy").alias("by"), F.explode(pts).alias("s"))
    s = first.unionByName(second)
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    t = ((F.col("s.x") - F.col("ax")) * dx + (F.col("s.y") - F.col("ay")) * dy) / (dx * dx + dy * dy)
    at_end = ((F.col("s.x") == F.col("ax")) & (F.col("s.y") == F.col("ay"))) | \
        ((F.col("s.x") == F.col("bx")) & (F.col("s.y") == F.col("by")))
    return (
        s.withColumn("t", t)
        .filter(~at_end & (F.col("t") > 0) & (F.col("t") < 1))
        .groupBy("fid", "part", "ring", "k")
        .agg(F.array_sort(F.collect_set(F.struct("t", F.col("s.x").alias("x"), F.col("s.y").alias("y")))).alias("cuts"))
    )


def split_segments(edges: DataFrame, pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Edges cut at all meeting points, merged into (lo, hi) segments with a net count.

    With ``by``, edges that differ in these columns stay apart.  ``lo`` is the
    endpoint with the lower y (lower x when level), so a segment's canonical
    direction points up, or right when it is level.
    """
    cuts = _split_points(pairs)
    e = edges.join(cuts, ["fid", "part", "ring", "k"], "left")
    start = F.struct(F.lit(0.0).alias("t"), F.col("ax").alias("x"), F.col("ay").alias("y"))
    end = F.struct(F.lit(1.0).alias("t"), F.col("bx").alias("x"), F.col("by").alias("y"))
    chain = F.concat(F.array(start), F.coalesce(F.col("cuts"), F.array().cast("array<struct<t:double,x:double,y:double>>")), F.array(end))
    pts = F.transform(chain, lambda c: F.struct(c["x"].alias("x"), c["y"].alias("y")))
    e = e.withColumn("chain", pts)
    p = e.select("fid", *by, F.explode(G.consecutive_pairs(F.col("chain"))).alias("p")).select(
        "fid", *by, F.col("p.a.x").alias("x1"), F.col("p.a.y").alias("y1"),
        F.col("p.b.x").alias("x2"), F.col("p.b.y").alias("y2"))
    p = p.filter((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
    up = (F.col("y1") < F.col("y2")) | ((F.col("y1") == F.col("y2")) & (F.col("x1") < F.col("x2")))
    p = p.select(
        "fid", *by,
        F.when(up, F.col("x1")).otherwise(F.col("x2")).alias("lox"),
        F.when(up, F.col("y1")).otherwise(F.col("y2")).alias("loy"),
        F.when(up, F.col("x2")).otherwise(F.col("x1")).alias("hix"),
        F.when(up, F.col("y2")).otherwise(F.col("y1")).alias("hiy"),
        F.when(up, 1).otherwise(-1).alias("sign"))
    return p.groupBy("fid", *by, "lox", "loy", "hix", "hiy").agg(F.sum("sign").alias("net")).filter(F.col("net") != 0)


def kept_boundary(segments: DataFrame) -> DataFrame:
    """Directed boundary segments of the region with winding number >= 1 (region on the left)."""
    mids = segments.select(
        "fid", "lox", "loy", "hix", "hiy", "net",
        ((F.col("lox") + F.col("hix")) / 2).alias("mx"), ((F.col("loy") + F.col("hiy")) / 2).alias("my"))
    targets = GV.in_rows(segments.filter("loy < hiy").select(
        "fid", F.col("lox").alias("tlx"), F.col("loy").alias("tly"), F.col("hix").alias("thx"),
        F.col("hiy").alias("thy"), F.col("net").alias("tnet")), "tly", "thy")
    j = GV.probe_rows(mids, "my", targets).join(targets, ["fid", "level", "row"]).filter(
        (F.col("tly") <= F.col("my")) & (F.col("my") < F.col("thy"))
        & ~((F.col("tlx") == F.col("lox")) & (F.col("tly") == F.col("loy"))
            & (F.col("thx") == F.col("hix")) & (F.col("thy") == F.col("hiy"))))
    j = j.withColumn("o", GV.orient_sign("tlx", "tly", "thx", "thy", "mx", "my")).filter(F.col("o") > 0)
    w = j.groupBy("fid", "lox", "loy", "hix", "hiy").agg(F.sum("tnet").alias("w"))
    s = segments.join(w, ["fid", "lox", "loy", "hix", "hiy"], "left").withColumn("w", F.coalesce("w", F.lit(0)))
    level = F.col("loy") == F.col("hiy")
    left = F.when(level, F.col("w")).otherwise(F.col("w") + F.col("net"))
    right = F.when(level, F.col("w") - F.col("net")).otherwise(F.col("w"))
    s = s.withColumns({"wl": left, "wr": right}).filter((F.col("wl") >= 1) != (F.col("wr") >= 1))
    forward = F.col("wl") >= 1
    return s.select(
        "fid",
        F.when(forward, F.col("lox")).otherwise(F.col("hix")).alias("x1"),
        F.when(forward, F.col("loy")).otherwise(F.col("hiy")).alias("y1"),
        F.when(forward, F.col("hix")).otherwise(F.col("lox")).alias("x2"),
        F.when(forward, F.col("hiy")).otherwise(F.col("loy")).alias("y2"))


def _chain_rings(x1, y1, x2, y2) -> list:
    """Closed simple rings from lists of directed edges, turning as far left as possible at each vertex."""
    outgoing: dict = {}
    for i, key in enumerate(zip(x1, y1)):
        outgoing.setdefault(key, []).append(i)
    used = [False] * len(x1)
    rings = []
    for start in range(len(x1)):
        if used[start]:
            continue
        path = [(x1[start], y1[start])]
        seen = {path[0]: 0}
        e = start
        while True:
            used[e] = True
            v = (x2[e], y2[e])
            if v in seen:
                loop = path[seen[v]:] + [v]
                rings.append(loop)
                for p in path[seen[v] + 1:]:
                    seen.pop(p, None)
                path = path[:seen[v] + 1]
            else:
                seen[v] = len(path)
                path.append(v)
            ways = [o for o in outgoing.get(v, []) if not used[o]]
            if not ways:
                break
            if len(ways) > 1:
                rx, ry = x1[e] - v[0], y1[e] - v[1]

                def clockwise(o):
                    ox, oy = x2[o] - v[0], y2[o] - v[1]
                    return -math.atan2(rx * oy - ry * ox, rx * ox + ry * oy) % (2 * math.pi)

                ways = [min(ways, key=clockwise)]
            e = ways[0]
    return [np.array(r, dtype=np.float64) for r in rings if len(r) >= 4]


def _polygons(x1, y1, x2, y2) -> list:
    """Polygons, each a shell and its holes, from the edges of one feature's boundary."""
    rings = _chain_rings(x1, y1, x2, y2)
    areas = [signed_area(r) for r in rings]
    shells = sorted((i for i, a in enumerate(areas) if a > 0), key=lambda i: areas[i])
    polygons = {i: [i] for i in shells}
    for h, a in enumerate(areas):
        if not a < 0:
            continue
        for s in shells:
            where = 0
            for px, py in rings[h]:
                where = point_in_ring(px, py, rings[s])
                if where != 0:
                    break
            if where == 1:
                polygons[s].append(h)
                break
    return [[rings[r] for r in polygons[s]] for s in sorted(polygons)]


def _assemble(boundaries: pa.Array) -> pa.Array:
    """The polygons of each boundary, given as a list of edges."""
    offsets = boundaries.offsets.to_pylist()
    ends = [boundaries.values.field(i).to_numpy() for i in range(4)]
    return geometry_array([_polygons(*(v[start:end].tolist() for v in ends)) for start, end in zip(offsets, offsets[1:])])


def assembled(boundary: DataFrame) -> DataFrame:
    """(fid, geometry): directed boundary edges (fid, x1, y1, x2, y2) chained into polygons with their holes."""
    ship_package(boundary.sparkSession)
    edges = F.sort_array(F.collect_list(F.struct("x1", "y1", "x2", "y2")))
    return boundary.groupBy("fid").agg(edges.alias("edges")).select("fid", F.arrow_udf(_assemble, GEOMETRY_TYPE)("edges").alias("geometry"))


def boundaries(segments: DataFrame) -> DataFrame:
    """``kept_boundary``, found in Arrow batches of whole features; only those too large or too crowded for that are spread over tasks."""
    ship_package(segments.sparkSession)
    names = ["lox", "loy", "hix", "hiy", "net"]
    whole = segments.groupBy("fid").agg(F.collect_list(F.struct(*names)).alias("segments"))
    found = materialize(whole.mapInArrow(boundary_batches, BOUNDARIES_SCHEMA))
    crowded = found.where("crowded").select("fid")
    kept = found.select("fid", F.inline("edges"))
    return kept if crowded.isEmpty() else kept.unionByName(kept_boundary(segments.join(crowded, "fid", "left_semi")))


def repair(features: DataFrame) -> DataFrame:
    """(fid, geometry, area) for each feature row given: the winding-rule repair of its geometry."""
    ship_package(features.sparkSession)
    f = materialize(features.select("fid", "geometry"))
    edges, pairs = meeting_edges(f)
    kept = materialize(boundaries(materialize(split_segments(edges, pairs))))
    area = kept.groupBy("fid").agg((F.sum(F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")) / 2).alias("area"))
    shapes = assembled(kept)
    empty = F.array().cast("array<array<array<struct<x:double,y:double>>>>")
    return (
        f.filter(F.col("geometry").isNotNull()).select("fid")
        .join(shapes, "fid", "left").join(area, "fid", "left")
        .select("fid", F.coalesce("geometry", empty).alias("geometry"),
                F.coalesce("area", F.lit(0.0)).alias("area"))
    )
