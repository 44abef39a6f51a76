"""Column expressions over the nested geometry type.

A geometry is ``array<array<array<struct<x, y>>>>``: polygons, each a list of
rings (shell first), each a list of vertices.  These expressions use Spark's
higher-order functions, so they run in the JVM without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of longitude and latitude in degrees, and the tolerance of the bounds rule.
LON_MIN, LON_MAX, LAT_MIN, LAT_MAX = -180.0, 180.0, -90.0, 90.0
BOUNDS_TOLERANCE = 1e-12

INF = float("inf")


def applied(value: Column, change) -> Column:
    """``change(value)`` with the value computed once, however often ``change`` uses it."""
    return F.get(F.transform(F.array(value), change), 0)


def all_points(geometry: Column) -> Column:
    return F.flatten(F.flatten(geometry))


def _nan_aware(values: Column, pick) -> Column:
    """Min or max of a double array; NaN when any value is NaN (Spark would otherwise skip it)."""
    return F.when(F.exists(values, lambda v: F.isnan(v)), F.lit(float("nan"))).otherwise(pick(values))


def envelope(geometry: Column) -> list[Column]:
    """xmin, ymin, xmax, ymax over all vertices, exact copies of stored doubles."""
    pts = all_points(geometry)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return [
        _nan_aware(xs, F.array_min).alias("xmin"),
        _nan_aware(ys, F.array_min).alias("ymin"),
        _nan_aware(xs, F.array_max).alias("xmax"),
        _nan_aware(ys, F.array_max).alias("ymax"),
    ]


def out_of_bounds(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """True unless the box lies within the lon/lat range plus tolerance; NaN or null fail."""
    ok = (
        (xmin >= LON_MIN - BOUNDS_TOLERANCE) & (xmax <= LON_MAX + BOUNDS_TOLERANCE)
        & (ymin >= LAT_MIN - BOUNDS_TOLERANCE) & (ymax <= LAT_MAX + BOUNDS_TOLERANCE)
        & ~F.isnan(xmin) & ~F.isnan(xmax) & ~F.isnan(ymin) & ~F.isnan(ymax)
    )
    return ~F.coalesce(ok, F.lit(False))


def finite_point(p: Column) -> Column:
    return ~F.isnan(p["x"]) & ~F.isnan(p["y"]) & (F.abs(p["x"]) != INF) & (F.abs(p["y"]) != INF)


def same_point(a: Column, b: Column) -> Column:
    """Equal in x and y as floats: NaN never equals anything."""
    return (a["x"] == b["x"]) & (a["y"] == b["y"]) & ~F.isnan(a["x"]) & ~F.isnan(a["y"])


def distinct_run_count(ring: Column) -> Column:
    """Vertices left after dropping each vertex equal to its predecessor."""
    return F.size(drop_repeats(ring))


def ring_is_closed(ring: Column) -> Column:
    return F.coalesce(
        (F.size(ring) > 0) & same_point(F.get(ring, 0), F.get(ring, F.size(ring) - 1)), F.lit(False))


def ring_is_finite(ring: Column) -> Column:
    return F.forall(ring, finite_point)


def previous(arr: Column) -> Column:
    """The array shifted by one: element i is arr[i-1], element 0 is null."""
    return F.concat(F.array(F.lit(None).cast("struct<x:double,y:double>")), F.slice(arr, 1, F.greatest(F.size(arr) - 1, F.lit(0))))


def drop_repeats(arr: Column) -> Column:
    """Vertices without the ones equal to their predecessor, in one pass over the array."""
    tagged = F.zip_with(arr, previous(arr), lambda p, q: F.struct(
        p.alias("p"), F.coalesce(~same_point(p, q), F.lit(True)).alias("keep")))
    kept = F.transform(F.filter(tagged, lambda t: t["keep"]), lambda t: t["p"])
    return F.when(F.size(arr) > 0, kept).otherwise(F.array().cast("array<struct<x:double,y:double>>"))


def consecutive_pairs(arr: Column) -> Column:
    """Array of (a, b) for consecutive elements, in one pass."""
    n = F.size(arr)
    head = F.slice(arr, 1, F.greatest(n - 1, F.lit(0)))
    tail = F.when(n >= 2, F.slice(arr, 2, F.greatest(n - 1, F.lit(1)))).otherwise(F.array().cast("array<struct<x:double,y:double>>"))
    return F.zip_with(head, tail, lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def ring_area(arr: Column) -> Column:
    """Shoelace signed area of a closed ring (positive counterclockwise)."""
    terms = F.transform(consecutive_pairs(arr), lambda e: e["a"]["x"] * e["b"]["y"] - e["b"]["x"] * e["a"]["y"])
    return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v) / 2
