"""Shared areas, overlaps, parents and repair changes against JTS and shapes of known area."""

import math
import random

import pytest

from boundqa.functions import shares
from boundqa.operators import points, repair
from boundqa.sources.archives import GEOMETRY_TYPE

FEATURE = f"release string, rel_path string, feature_idx int, geometry {GEOMETRY_TYPE}"


def square(x, y, size):
    return [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]


def exact(geometry):
    """Coordinates as doubles, which the schema asks for."""
    return [[[(float(x), float(y)) for x, y in ring] for ring in polygon] for polygon in geometry]


def star(rng, x, y, size):
    """A made-up polygon around a point, often with a hole."""
    n = rng.randint(3, 40)
    angles = sorted(rng.random() * 2 * math.pi for _ in range(n))
    if max(b - a for a, b in zip(angles, angles[1:] + [angles[0] + 2 * math.pi])) >= 3:
        return [square(x, y, size)]
    ring = [(x + size * (r := rng.uniform(0.3, 1)) * math.cos(a), y + size * r * math.sin(a)) for a in angles]
    shape = [ring + ring[:1]]
    if n > 20:
        shape.append(square(x - size / 50, y - size / 50, size / 25)[::-1])
    return shape


@pytest.fixture(scope="module")
def layer():
    rng = random.Random(7)
    shapes = [[star(rng, rng.uniform(0, 4), rng.uniform(50, 54), 10 ** rng.uniform(-2, 0.3))] for _ in range(60)]
    # Neighbours that share borders, one inside another's hole, equal ones and one of two parts.
    shapes += [[[square(10 + i, 50 + j, 1)]] for i in range(3) for j in range(3)]
    shapes += [[[square(20, 50, 4), square(21, 51, 2)[::-1]]], [[square(21, 51, 2)]], [[square(21, 51, 2)]],
               [[square(20, 50, 0.5)], [square(23, 53, 2)]], []]
    return shapes


def test_units_at_points(spark):
    units = [(0, [[square(0, 0, 4), square(1, 1, 2)[::-1]]]), (1, [[square(1, 1, 1)], [square(8, 8, 1)]]), (2, [])]
    rows = spark.createDataFrame([(i, exact(g)) for i, g in units], f"unit int, geometry {GEOMETRY_TYPE}")
    places = {(0.5, 0.5): {0}, (0, 2): {0}, (4, 4): {0}, (1, 1.5): {0, 1}, (1.5, 1.5): {1}, (2.5, 2.5): {None}, (3, 3): {0}, (2, 2): {1},
              (8.5, 8): {1}, (8.5, 8.5): {1}, (9, 9): {1}, (5, 2): {None}, (-1, 0): {None}, (float("nan"), 1): {None}, (None, 1): {None}}
    asked = [(n, None if x is None else float(x), float(y)) for n, (x, y) in enumerate(places)]
    got = points.units_at(spark.createDataFrame(asked + asked[:1], "n int, x double, y double"), rows).collect()
    assert [{r.unit for r in got if r.n == n} for n in range(len(places))] == list(places.values())
    assert len([r for r in got if r.n == 0]) == 2  # a repeated point keeps its own row


UNIT = f"alpha3 string, level string, release string, unit_name string, geometry {GEOMETRY_TYPE}"


def united(jts, shapes):
    whole = jts.build([])
    for shape in shapes:
        whole = whole.union(jts.build(shape))
    return whole
