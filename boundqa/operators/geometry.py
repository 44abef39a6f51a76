"""Polygon validity as Spark jobs over rings, edges and grid cells.

The OGC Simple Features rules are checked without a geometry library:

1. Ring structure: finite, closed, at least four points once consecutive repeats
   are dropped.
2. Edge pairs: features are searched whole, in Arrow batches where they are read,
   and only pairs that meet are kept.  A feature too large or too crowded for that
   is spread over tasks instead: every edge lies in a few cells of a grid as coarse as the edge is
   long, and edges are joined with those at least as long on (feature, grid,
   cell).  So each task compares only nearby edges, and one long border does not
   crowd the short ones into its cells.  Each candidate pair is counted once (in
   the cell of the lower-left corner of the two boxes' overlap) and classified
   exactly in Arrow batches.
3. Rings that touch may also pass through each other there, which the order of
   their edges around the point tells exactly.
4. Containment by ray parity, for features of several rings: each ring gets a probe vertex that lies on no
   other ring, and crossings to its right are counted per target ring.  This is done with the search
   for edge pairs; only for features spread over tasks, probes are joined with the edges of their rows.
5. Connected interior: the graph of rings and touch points must have no cycle.

Every feature row must carry ``fid``, a unique feature id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boundqa.functions import geometry as G
from boundqa.functions.contacts import CONTACTS_SCHEMA, contact_batches
from boundqa.functions.predicates import orient
from boundqa.functions.segments import CROSS, NONE, OVERLAP, TOUCH, classify, passes_through
from boundqa.session import materialize, ship_package, stored

# Cell side of the finest grid, as a power of two; shorter edges share it.  Smaller
# cells could not be told apart by a 64-bit index within the range of coordinates.
FINEST = -50

REASONS = [
    "non_finite", "unclosed_ring", "too_few_points", "self_intersection", "ring_crossing",
    "overlapping_polygons", "hole_outside_shell", "nested_holes", "disconnected_interior",
    "nested_shells",
]

_EDGE_COLS = ["fid", "part", "ring", "k", "n_edges", "ax", "ay", "bx", "by"]


def level_of(extent: Column) -> Column:
    """The power of four, as an exponent of two, whose grid cells are at least as large as ``extent``."""
    power = F.least(F.log2(extent), F.lit(1022.0))
    return F.when(extent > 2.0 ** FINEST, 2 * F.ceil(power / 2).cast("int")).otherwise(FINEST)


def cell_of(v: Column, level: Column) -> Column:
    """Index of the cell that holds a coordinate in the grid of a level."""
    return F.floor(v / F.pow(F.lit(2.0), level))


def cells_of(low: Column, high: Column, level: Column) -> Column:
    """Indexes of all cells from ``low`` to ``high``; few if the level is that of their distance or coarser."""
    return F.sequence(cell_of(low, level), cell_of(high, level))


def in_rows(lines: DataFrame, low: str, high: str) -> DataFrame:
    """Lines with the (level, row) of each row of their own grid that they reach from ``low`` to ``high``."""
    placed = lines.withColumn("level", level_of(F.col(high) - F.col(low)))
    return placed.withColumn("row", F.explode(cells_of(F.col(low), F.col(high), F.col("level"))))


def probe_rows(points: DataFrame, y: str, lines: DataFrame) -> DataFrame:
    """Points with the (level, row) in which lines of their feature may pass their height."""
    levels = lines.groupBy("fid").agg(F.collect_set("level").alias("levels"))
    placed = points.join(levels, "fid").withColumn("level", F.explode("levels")).drop("levels")
    return placed.withColumn("row", cell_of(F.col(y), F.col("level")))


def ring_rows(features: DataFrame) -> DataFrame:
    """One row per ring with structure flags and its vertices without consecutive repeats."""
    r = (
        features.filter(F.col("geometry").isNotNull())
        .select("fid", F.posexplode("geometry").alias("part", "polygon"))
        .select("fid", "part", F.posexplode("polygon").alias("ring", "pts"))
    )
    pts = F.col("pts")
    clean = G.drop_repeats(pts)
    return r.select(
        "fid", "part", "ring",
        G.ring_is_finite(pts).alias("finite"),
        G.ring_is_closed(pts).alias("closed"),
        (G.distinct_run_count(pts) >= 4).alias("enough"),
        clean.alias("clean"),
    )


def edge_rows(rings: DataFrame) -> DataFrame:
    """Edges between consecutive distinct vertices of finite rings."""
    c = F.col("clean")
    n = F.size(c)
    return (
        rings.filter(F.col("finite") & (n >= 2))
        # Counted before the ring is spread, so that no edge carries the ring's vertices along.
        .select("fid", "part", "ring", (n - 1).alias("n_edges"), G.consecutive_pairs(c).alias("edges"))
        .select("fid", "part", "ring", "n_edges", F.posexplode("edges").alias("k", "e"))
        .select("fid", "part", "ring", "n_edges", "k",
                F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"),
                F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by"))
    )


def _placed_edges(edges: DataFrame) -> DataFrame:
    """Edges with their boxes and the level of the grid that suits their length."""
    e = edges.withColumns({
        "minx": F.least("ax", "bx"), "maxx": F.greatest("ax", "bx"),
        "miny": F.least("ay", "by"), "maxy": F.greatest("ay", "by"),
    })
    return e.withColumn("own", level_of(F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"))))


def _in_cells(edges: DataFrame) -> DataFrame:
    """One row for each cell (cx, cy) that an edge's box reaches in the grid of its ``level``; (x0, y0) is the first."""
    e = edges.withColumns({"x0": cell_of(F.col("minx"), F.col("level")), "y0": cell_of(F.col("miny"), F.col("level"))})
    e = e.withColumn("cx", F.explode(F.sequence("x0", cell_of(F.col("maxx"), F.col("level")))))
    return e.withColumn("cy", F.explode(F.sequence("y0", cell_of(F.col("maxy"), F.col("level")))))


def placed_pairs(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges as searchers, in all grids of their feature as coarse as theirs or coarser, and in their own grid only."""
    placed = _placed_edges(edges)
    levels = placed.groupBy("fid").agg(F.collect_set("own").alias("levels"))
    searchers = placed.join(levels, "fid").withColumn(
        "level", F.explode(F.filter("levels", lambda v: v >= F.col("own")))).drop("levels")
    return _in_cells(searchers), _in_cells(placed.withColumn("level", F.col("own")))


# The rounded turn of three points is right in sign beyond this share of its two
# products (a little over Shewchuk's bound), and where no product underflows.
TURN_ERROR, TURN_LEAST = 4e-16, 1e-290


def _turn(edge, p) -> tuple[Column, Column]:
    """(value, error bound) of the turn from an edge to point p, from differences to that point."""
    left = (edge("ax") - p[0]) * (edge("by") - p[1])
    right = (edge("ay") - p[1]) * (edge("bx") - p[0])
    return F.nanvl(left - right, F.lit(0.0)), F.lit(TURN_ERROR) * (F.abs(left) + F.abs(right)) + F.lit(TURN_LEAST)


def _same_side(edge, p, q) -> Column:
    """Both points are proven strictly on the same side of the edge's line."""
    (s1, b1), (s2, b2) = _turn(edge, p), _turn(edge, q)
    return ((s1 > b1) & (s2 > b2)) | ((s1 < -b1) & (s2 < -b2))


def _off_line(edge, p) -> Column:
    """The point is proven not on the edge's line."""
    value, bound = _turn(edge, p)
    return F.abs(value) > bound


_PAIR_SCHEMA = (
    "fid bigint, p1 int, r1 int, k1 int, n1 int, p2 int, r2 int, k2 int, kind int, "
    "px double, py double, qx double, qy double, "
    "ax double, ay double, bx double, by double, cx double, cy double, dx double, dy double"
)


def _classify_batches(batches):
    for b in batches:
        cols = {name: b.column(name).to_numpy(zero_copy_only=False) for name in b.schema.names}
        kind, px, py, qx, qy = classify(cols["ax"], cols["ay"], cols["bx"], cols["by"],
                                        cols["cx"], cols["cy"], cols["dx"], cols["dy"])
        keep = kind != NONE
        out = {k: v[keep] for k, v in cols.items()}
        out.update(kind=kind[keep].astype(np.int32), px=px[keep], py=py[keep], qx=qx[keep], qy=qy[keep])
        names = [f.split()[0] for f in _PAIR_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(out[n]) for n in names], names=names)


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Pairs of edges of one feature that share at least one point, classified exactly.

    Each edge looks for those at least as long as itself, in the cells of their
    grids.  A pair with overlapping boxes is kept only in the cell holding the
    lower-left corner of the overlap, so it is classified once.
    """
    ship_package(edges.sparkSession)
    l, r = (side.alias(name) for side, name in zip(placed_pairs(edges), "lr"))

    def lc(name):
        return F.col(f"l.{name}")

    def rc(name):
        return F.col(f"r.{name}")

    first = (lc("part") < rc("part")) | ((lc("part") == rc("part")) & (
        (lc("ring") < rc("ring")) | ((lc("ring") == rc("ring")) & (lc("k") < rc("k")))))
    overlap = (lc("minx") <= rc("maxx")) & (rc("minx") <= lc("maxx")) \
        & (lc("miny") <= rc("maxy")) & (rc("miny") <= lc("maxy"))
    home = (lc("cx") == F.greatest(lc("x0"), rc("x0"))) & (lc("cy") == F.greatest(lc("y0"), rc("y0")))
    # Drop, inside the JVM, pairs whose rounded orientations already prove the
    # answer: disjoint segments, and neighbouring edges of a ring that are not
    # collinear (they share only their common vertex).  Only real or undecided
    # contacts go on to the exact classification in Python.
    pa, pb = (lc("ax"), lc("ay")), (lc("bx"), lc("by"))
    pc, pd = (rc("ax"), rc("ay")), (rc("bx"), rc("by"))
    same_ring = (lc("part") == rc("part")) & (lc("ring") == rc("ring"))
    step = F.abs(rc("k") - lc("k"))
    later, earlier = lc("k") > rc("k"), lc("k") < rc("k")
    last = lc("n_edges") - 1
    apart = _same_side(lc, pc, pd) | _same_side(rc, pa, pb)
    # Neighbours share one vertex; they meet elsewhere only if collinear, which
    # the far end of the later edge (or the start of the closing edge) rules out.
    plain_corner = same_ring & (
        (((step == 1) & earlier) | ((step == last) & later)) & _off_line(lc, pd)
        | (((step == 1) & later) | ((step == last) & earlier)) & _off_line(lc, pc))
    # Cheap tests first: the conjunction is evaluated left to right and stops early.
    cond = ((lc("fid") == rc("fid")) & (lc("level") == rc("level")) & (lc("cx") == rc("cx")) & (lc("cy") == rc("cy"))
            & overlap & home & ((lc("own") < rc("own")) | first) & ~plain_corner & ~apart)
    found = l.join(r, cond, "inner")
    edge = ["part", "ring", "k", "n_edges", "ax", "ay", "bx", "by"]
    one, other = (F.struct(*[side(c).alias(c) for c in edge]) for side in (lc, rc))
    found = found.select(lc("fid").alias("fid"), F.when(first, one).otherwise(other).alias("l"),
                         F.when(first, other).otherwise(one).alias("r"))
    cand = found.select(
        "fid", lc("part").alias("p1"), lc("ring").alias("r1"), lc("k").alias("k1"),
        lc("n_edges").alias("n1"), rc("part").alias("p2"), rc("ring").alias("r2"), rc("k").alias("k2"),
        F.lit(0).alias("kind"), *(F.lit(0.0).alias(c) for c in ("px", "py", "qx", "qy")),
        lc("ax").alias("ax"), lc("ay").alias("ay"), lc("bx").alias("bx"), lc("by").alias("by"),
        rc("ax").alias("cx"), rc("ay").alias("cy"), rc("bx").alias("dx"), rc("by").alias("dy"),
    )
    return cand.mapInArrow(_classify_batches, _PAIR_SCHEMA)


def contacts(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(number of rings and flags on them for each feature with a geometry, pairs of edges that meet as ``edge_pairs`` gives them).

    For ``crowded`` features the flags don't tell where their rings lie.
    Neighbours on a ring that only share their common vertex may be left out of the pairs.
    """
    ship_package(features.sparkSession)
    f = features.select("fid", "geometry").filter(F.col("geometry").isNotNull())
    found = materialize(f.mapInArrow(contact_batches, CONTACTS_SCHEMA))
    pairs = found.select("fid", F.inline("pairs"))
    crowded = found.filter("crowded").select("fid")
    if not crowded.isEmpty():
        rings = stored(ring_rows(f.join(crowded, "fid", "left_semi")), "rings")
        pairs = materialize(pairs.unionByName(edge_pairs(materialize(edge_rows(rings)))))
    return found.drop("pairs"), pairs


def pair_flags(pairs: DataFrame) -> DataFrame:
    """Per feature: self-intersections, ring crossings and polygon overlaps."""
    same_ring = (F.col("p1") == F.col("p2")) & (F.col("r1") == F.col("r2"))
    adjacent = same_ring & (((F.col("k2") - F.col("k1")) == 1) | ((F.col("k1") == 0) & (F.col("k2") == F.col("n1") - 1)))
    bad_self = same_ring & ((~adjacent) | (F.col("kind") == OVERLAP))
    solid = F.col("kind").isin(CROSS, OVERLAP)
    same_part = F.col("p1") == F.col("p2")
    return pairs.groupBy("fid").agg(
        F.count(F.when(same_ring & ~adjacent, 1)).alias("bad_pairs"),
        F.count(F.when(same_part & ~same_ring & (F.col("kind") == CROSS), 1)).alias("ring_crossings"),
        F.bool_or(bad_self).alias("self_intersection"),
        F.bool_or(same_part & ~same_ring & solid).alias("ring_crossing"),
        F.bool_or(~same_part & solid).alias("overlapping_polygons"),
    )


def touch_points(pairs: DataFrame) -> DataFrame:
    """Distinct points where two different rings of a feature touch."""
    t = pairs.filter((F.col("kind") == TOUCH) & ~((F.col("p1") == F.col("p2")) & (F.col("r1") == F.col("r2"))))
    return t.select("fid", "p1", "r1", "p2", "r2", "px", "py").distinct()


@F.pandas_udf(T.BooleanType())
def _passes(tx: pd.Series, ty: pd.Series, ax: pd.Series, ay: pd.Series, bx: pd.Series, by: pd.Series,
            cx: pd.Series, cy: pd.Series, dx: pd.Series, dy: pd.Series) -> pd.Series:
    return pd.Series(passes_through(*(v.to_numpy() for v in (tx, ty, ax, ay, bx, by, cx, cy, dx, dy))))


def passing_flags(pairs: DataFrame) -> DataFrame:
    """Per feature: rings of one polygon, or of two, that pass through each other at a vertex."""
    point = F.struct(F.col("px").alias("x"), F.col("py").alias("y"))

    def rays(*ends):
        found = F.array(*[F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in ends])
        return F.filter(found, lambda p: p != point)

    # A simple ring has two edge ends around the point, so the least and the greatest are both.
    one, other = rays(("ax", "ay"), ("bx", "by")), rays(("cx", "cy"), ("dx", "dy"))
    met = pairs.filter((F.col("kind") == TOUCH) & ((F.col("p1") != F.col("p2")) | (F.col("r1") != F.col("r2"))))
    ends = met.groupBy("fid", "p1", "r1", "p2", "r2", "px", "py").agg(
        F.min(F.array_min(one)).alias("a"), F.max(F.array_max(one)).alias("b"),
        F.min(F.array_min(other)).alias("c"), F.max(F.array_max(other)).alias("d"))
    passed = ends.filter(_passes("px", "py", "a.x", "a.y", "b.x", "b.y", "c.x", "c.y", "d.x", "d.y"))
    return passed.groupBy("fid").agg(F.bool_or(F.col("p1") == F.col("p2")).alias("rings_pass"),
                                     F.bool_or(F.col("p1") != F.col("p2")).alias("polygons_pass"))


@F.pandas_udf(T.IntegerType())
def orient_sign(ax: pd.Series, ay: pd.Series, bx: pd.Series, by: pd.Series,
                cx: pd.Series, cy: pd.Series) -> pd.Series:
    """Exact turn direction of a -> b -> c, evaluated over Arrow batches."""
    return pd.Series(orient(ax.to_numpy(), ay.to_numpy(), bx.to_numpy(), by.to_numpy(),
                            cx.to_numpy(), cy.to_numpy()).astype(np.int32))


def probes(rings: DataFrame, touches: DataFrame) -> DataFrame:
    """One probe point per ring: its first vertex that touches no other ring.

    Only rings that touch another ring need the vertex scan; the others use
    their first vertex.
    """
    touched = touches.select("fid", F.col("p1").alias("part"), F.col("r1").alias("ring"), "px", "py").unionByName(
        touches.select("fid", F.col("p2").alias("part"), F.col("r2").alias("ring"), "px", "py")).distinct()
    touched_rings = touched.select("fid", "part", "ring").distinct().withColumn("_t", F.lit(True))
    base = rings.filter(F.col("finite") & (F.size("clean") >= 1)).join(touched_rings, ["fid", "part", "ring"], "left")
    first = F.get(F.col("clean"), 0)
    second = F.get(F.col("clean"), 1)
    plain = base.filter(F.col("_t").isNull()).select(
        "fid", "part", "ring", first["x"].alias("px"), first["y"].alias("py"))
    busy = base.filter(F.col("_t").isNotNull())
    verts = busy.select("fid", "part", "ring", F.posexplode("clean").alias("i", "p")).select(
        "fid", "part", "ring", "i", F.col("p.x").alias("px"), F.col("p.y").alias("py"))
    free = verts.join(touched, ["fid", "part", "ring", "px", "py"], "left_anti")
    first_free = free.groupBy("fid", "part", "ring").agg(F.min_by(F.struct("px", "py"), "i").alias("p"))
    fallback = busy.select(
        "fid", "part", "ring",
        ((first["x"] + second["x"]) / 2).alias("mx"),
        ((first["y"] + second["y"]) / 2).alias("my"))
    chosen = fallback.join(first_free, ["fid", "part", "ring"], "left").select(
        "fid", "part", "ring", F.coalesce(F.col("p.px"), F.col("mx")).alias("px"),
        F.coalesce(F.col("p.py"), F.col("my")).alias("py"))
    return plain.unionByName(chosen)


def inside_pairs(probe_points: DataFrame, edges: DataFrame) -> DataFrame:
    """(fid, part, ring, t_part, t_ring) where the probe of the ring lies inside the target ring.

    The probe joins the edges near its height only; a ray to +x crosses an edge
    when the edge straddles the probe's y (half-open) and the probe is on its
    inner side, decided exactly.
    """
    lines = in_rows(edges.select(
        "fid", F.col("part").alias("t_part"), F.col("ring").alias("t_ring"), "ax", "ay", "bx", "by",
        F.least("ay", "by").alias("low"), F.greatest("ay", "by").alias("high")).filter("low < high"), "low", "high")
    p = probe_rows(probe_points, "py", lines)
    j = p.join(lines, ["fid", "level", "row"]).filter(
        ~((F.col("part") == F.col("t_part")) & (F.col("ring") == F.col("t_ring")))
        & ((F.col("ay") <= F.col("py")) != (F.col("by") <= F.col("py"))))
    o = orient_sign("ax", "ay", "bx", "by", "px", "py")
    up = F.col("by") > F.col("ay")
    crossing = j.withColumn("o", o).filter((up & (F.col("o") > 0)) | (~up & (F.col("o") < 0)))
    counts = crossing.groupBy("fid", "part", "ring", "t_part", "t_ring").count()
    return counts.filter(F.col("count") % 2 == 1).drop("count")


def containment_flags(rings: DataFrame, inside: DataFrame) -> DataFrame:
    """Per feature: a hole outside its shell, nested holes, nested polygons."""
    holes = rings.filter(F.col("ring") > 0).select("fid", "part", "ring")
    in_shell = inside.filter((F.col("t_part") == F.col("part")) & (F.col("t_ring") == 0) & (F.col("ring") > 0))
    outside = holes.join(in_shell.select("fid", "part", "ring"), ["fid", "part", "ring"], "left_anti") \
        .groupBy("fid").agg(F.lit(True).alias("hole_outside_shell"))
    nested_holes = inside.filter((F.col("t_part") == F.col("part")) & (F.col("ring") > 0) & (F.col("t_ring") > 0)) \
        .groupBy("fid").agg(F.lit(True).alias("nested_holes"))
    shells_in = inside.filter((F.col("t_part") != F.col("part")) & (F.col("ring") == 0))
    in_q_shell = shells_in.filter(F.col("t_ring") == 0).select("fid", "part", "t_part")
    in_q_hole = shells_in.filter(F.col("t_ring") > 0).select("fid", "part", "t_part").distinct()
    nested_shells = in_q_shell.join(in_q_hole, ["fid", "part", "t_part"], "left_anti") \
        .groupBy("fid").agg(F.lit(True).alias("nested_shells"))
    return outside.join(nested_holes, "fid", "full").join(nested_shells, "fid", "full")


def _cycle_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    """Union-find over one polygon's bipartite graph of rings and touch points."""
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    cycle = False
    edges = set()
    for ra, rb, px, py in zip(pdf["r1"], pdf["r2"], pdf["px"], pdf["py"]):
        point = ("p", float(px), float(py))
        for ring in (("r", int(ra)), ("r", int(rb))):
            edges.add((ring, point))
    for ring, point in sorted(edges):
        a, b = find(ring), find(point)
        if a == b:
            cycle = True
            break
        parent[a] = b
    return pd.DataFrame({"fid": [pdf["fid"].iloc[0]], "part": [pdf["p1"].iloc[0]], "cyclic": [cycle]})


def connectivity(touches: DataFrame) -> DataFrame:
    """Per polygon: number of points where rings touch and whether the touch graph has a cycle.

    The graph has rings and touch points as nodes, so several rings meeting at
    one point do not form a cycle, while two rings touching at two points do.
    Only polygons where rings touch at least twice can hold a cycle, so only those
    go through the grouped Python step.
    """
    same = touches.filter(F.col("p1") == F.col("p2"))
    counted = same.groupBy("fid", "p1").agg(
        F.count_distinct("px", "py").alias("touches"), F.count(F.lit(1)).alias("meetings"))
    multi = same.join(counted.filter(F.col("meetings") >= 2).select("fid", "p1"), ["fid", "p1"], "left_semi")
    cyc = multi.groupBy("fid", "p1").applyInPandas(_cycle_groups, "fid bigint, part int, cyclic boolean")
    return counted.withColumnRenamed("p1", "part").join(cyc, ["fid", "part"], "left").select(
        "fid", "part", "touches", F.coalesce("cyclic", F.lit(False)).alias("cyclic"))


def validity(features: DataFrame) -> DataFrame:
    """(fid, is_valid, reason) for every feature row; null geometry gives null."""
    f = features.select("fid", "geometry")
    structure, pairs = contacts(f)
    touches = materialize(touch_points(pairs))
    crowded = structure.filter("crowded").select("fid")
    if not crowded.isEmpty():
        rings = stored(ring_rows(f.join(crowded, "fid", "left_semi")), "rings")
        places = containment_flags(rings, inside_pairs(probes(rings, touches), edge_rows(rings)))
        unplaced = structure.filter("crowded").drop("hole_outside_shell", "nested_holes", "nested_shells")
        structure = structure.filter("not crowded").unionByName(unplaced.join(places, "fid", "left"))
    conn = connectivity(touches).groupBy("fid").agg(F.bool_or("cyclic").alias("disconnected_interior"))
    flags = (
        f.select("fid", F.col("geometry").isNull().alias("null_shape"))
        .join(structure, "fid", "left")
        .join(pair_flags(pairs).drop("bad_pairs", "ring_crossings"), "fid", "left")
        .join(passing_flags(pairs), "fid", "left")
        .join(conn, "fid", "left")
    )
    no = F.lit(False)
    flags = flags.withColumns({
        "ring_crossing": F.coalesce("ring_crossing", no) | F.coalesce("rings_pass", no),
        "overlapping_polygons": F.coalesce("overlapping_polygons", no) | F.coalesce("polygons_pass", no),
    })
    reason = F.lit(None).cast("string")
    for name in reversed(REASONS):
        reason = F.when(F.coalesce(F.col(name), F.lit(False)), F.lit(name)).otherwise(reason)
    return flags.select(
        "fid",
        F.when(~F.col("null_shape"), reason.isNull()).alias("is_valid"),
        F.when(~F.col("null_shape"), reason).alias("reason"),
    )


def self_intersections(features: DataFrame) -> DataFrame:
    """Per finite feature: touching non-consecutive edge pairs of one ring, and ring crossings."""
    structure, pairs = contacts(features)
    finite = structure.filter("n_rings > 0 and not non_finite").select("fid")
    counts = pair_flags(pairs).select("fid", "bad_pairs", "ring_crossings")
    return finite.join(counts, "fid", "left").select(
        "fid", F.coalesce("bad_pairs", F.lit(0)).cast("bigint").alias("bad_pairs"),
        F.coalesce("ring_crossings", F.lit(0)).cast("bigint").alias("ring_crossings"))


def interior_connectivity(features: DataFrame) -> DataFrame:
    """One row per polygon: points where its rings touch and whether its interior is connected."""
    f = features.select("fid", "geometry")
    conn = connectivity(materialize(touch_points(contacts(f)[1])))
    parts = f.filter(F.col("geometry").isNotNull()).select(
        "fid", F.posexplode("geometry").alias("part", "polygon")).select("fid", "part")
    return parts.join(conn, ["fid", "part"], "left").select(
        "fid", F.col("part").alias("part_idx"), F.coalesce("touches", F.lit(0)).cast("int").alias("touches"),
        (~F.coalesce("cyclic", F.lit(False))).alias("connected"))
