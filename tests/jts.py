"""JTS (bundled with PySpark) as an independent geometry oracle for tests, via the JVM gateway."""

from __future__ import annotations

import math


class Jts:
    def __init__(self, spark):
        self.jvm = spark._jvm
        self.gw = spark.sparkContext._gateway
        self.geom = self.jvm.org.locationtech.jts.geom
        self.gf = self.geom.GeometryFactory()

    def _ring(self, pts):
        arr = self.gw.new_array(self.geom.Coordinate, len(pts))
        for i, (x, y) in enumerate(pts):
            arr[i] = self.geom.Coordinate(float(x), float(y))
        return self.gf.createLinearRing(arr)

    def build(self, geometry, drop_nonfinite=False):
        """A JTS MultiPolygon from nested lists [[ring, ...], ...] of (x, y) points."""
        polys = []
        for poly in geometry:
            rings = []
            for ring in poly:
                pts = [(p[0], p[1]) for p in ring]
                if drop_nonfinite:
                    pts = [p for p in pts if math.isfinite(p[0]) and math.isfinite(p[1])]
                    if pts and pts[0] != pts[-1]:
                        pts.append(pts[0])
                    if len(pts) < 4:
                        continue
                rings.append(self._ring(pts))
            if not rings:
                continue
            holes = self.gw.new_array(self.geom.LinearRing, len(rings) - 1)
            for i, h in enumerate(rings[1:]):
                holes[i] = h
            polys.append(self.gf.createPolygon(rings[0], holes))
        arr = self.gw.new_array(self.geom.Polygon, len(polys))
        for i, p in enumerate(polys):
            arr[i] = p
        return self.gf.createMultiPolygon(arr) if len(polys) != 1 else polys[0]

    def is_valid(self, geometry) -> bool:
        try:
            return bool(self.build(geometry).isValid())
        except Exception:
            return False

    def buffer_area(self, geometry) -> float:
        return float(self.build(geometry, drop_nonfinite=True).buffer(0.0).getArea())
