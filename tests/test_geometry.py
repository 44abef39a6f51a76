"""Validity, self-intersections, connectivity and repair against JTS and hand-worked cases."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boundqa.functions import windings
from boundqa.operators import geometry as GV
from boundqa.operators import repair as GR
from boundqa.session import materialize
from boundqa.sources.archives import GEOMETRY_TYPE
from tests.jts import Jts
from tests.winding import winding_area

NAN = float("nan")

# Hand-made shapes, each a list of polygons of rings of (x, y); expected validity reason.
CASES = {
    "square": ([[[(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)]]], None),
    "bowtie": ([[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]], "self_intersection"),
    "spike": ([[[(0, 0), (0, 1), (1, 1), (1, 0), (2, 0), (1, 0), (0, 0)]]], "self_intersection"),
    "pinched": ([[[(0, 0), (0, 2), (1, 1), (2, 2), (2, 0), (1, 1), (0, 0)]]], "self_intersection"),
    "hole_touch_once": ([[[(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)],
                          [(0, 2), (2, 3), (2, 1), (0, 2)]]], None),
    "hole_touch_twice": ([[[(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)],
                           [(0, 2), (2, 4), (2, 0), (0, 2)]]], "disconnected_interior"),
    "hole_outside": ([[[(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)],
                       [(5, 5), (6, 5), (6, 6), (5, 6), (5, 5)]]], "hole_outside_shell"),
    "nested_holes": ([[[(0, 0), (0, 9), (9, 9), (9, 0), (0, 0)],
                       [(1, 1), (8, 1), (8, 8), (1, 8), (1, 1)],
                       [(3, 3), (5, 3), (5, 5), (3, 5), (3, 3)]]], "nested_holes"),
    "hole_crosses_shell": ([[[(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)],
                             [(3, 1), (5, 1), (5, 3), (3, 3), (3, 1)]]], "ring_crossing"),
    "overlapping_parts": ([[[(0, 0), (0, 2), (2, 2), (2, 0), (0, 0)]],
                           [[(1, 1), (1, 3), (3, 3), (3, 1), (1, 1)]]], "overlapping_polygons"),
    "nested_parts": ([[[(0, 0), (0, 9), (9, 9), (9, 0), (0, 0)]],
                      [[(3, 3), (3, 5), (5, 5), (5, 3), (3, 3)]]], "nested_shells"),
    "island_in_lake": ([[[(0, 0), (0, 9), (9, 9), (9, 0), (0, 0)], [(1, 1), (8, 1), (8, 8), (1, 8), (1, 1)]],
                        [[(3, 3), (3, 5), (5, 5), (5, 3), (3, 3)]]], None),
    "touching_parts": ([[[(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)]],
                        [[(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]]], None),
    "unclosed": ([[[(0, 0), (0, 1), (1, 1), (1, 0)]]], "unclosed_ring"),
    "too_few": ([[[(0, 0), (0, 1), (0, 1), (0, 0)]]], "too_few_points"),
    "nan_vertex": ([[[(0, 0), (0, 1), (NAN, 1), (1, 0), (0, 0)]]], "non_finite"),
    "collapsed": ([[[(0, 0), (1, 1), (2, 2), (1, 1), (0, 0)]]], "self_intersection"),
    "touch_near_origin": ([[[(-30.260293930768967, -20.878923267126083), (50.433823853731155, 34.79820695519447),
                             (3.127123683691025, 17.04640656709671), (2.384185791015625e-07, 5.662441253662109e-07),
                             (-17.046405762434006, 3.127124011516571), (-30.260293930768967, -20.878923267126083)]]],
                          "self_intersection"),
    "part_enters_at_vertices": ([[[(0, 0), (0, 2), (2, 2), (2, 0), (0, 0)]],
                                 [[(2, 1.5), (3, 1), (2, 0.5), (1, 1), (2, 1.5)]]], "overlapping_polygons"),
    "part_leaves_lake_at_vertices": ([[[(0, 0), (0, 9), (9, 9), (9, 0), (0, 0)], [(1, 1), (5, 1), (5, 5), (1, 5), (1, 1)]],
                                      [[(5, 4), (4, 3), (5, 2), (6, 3), (5, 4)]]], "overlapping_polygons"),
    "tiny_parts_far_apart": ([[[(x, 0), (x, 1e-8), (x + 1e-8, 1e-8), (x + 1e-8, 0), (x, 0)]] for x in (-179, 179)], None),
    "three_rings_one_point": ([[[(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)],
                                [(0, 2), (1, 3), (1, 1), (0, 2)]]], None),
}


def _frame(spark, shapes):
    rows = [(i, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in g])
            for i, g in enumerate(shapes)]
    return spark.createDataFrame(rows, f"fid bigint, geometry {GEOMETRY_TYPE}")


def test_hand_cases_match_expected_reasons_and_jts(spark):
    names = sorted(CASES)
    df = _frame(spark, [CASES[n][0] for n in names])
    got = {r.fid: (r.is_valid, r.reason) for r in GV.validity(df).collect()}
    jts = Jts(spark)
    for i, name in enumerate(names):
        shape, reason = CASES[name]
        assert got[i] == (reason is None, reason), name
        assert got[i][0] == jts.is_valid(shape), name


def _random_shapes(n, seed):
    rnd = random.Random(seed)
    shapes = []
    for _ in range(n):
        polys = []
        for _ in range(rnd.choice([1, 1, 2])):
            rings = []
            for _ in range(rnd.choice([1, 1, 2])):
                k = rnd.randint(3, 7)
                pts = [(rnd.randint(0, 6), rnd.randint(0, 6)) for _ in range(k)]
                rings.append(pts + [pts[0]])
            polys.append(rings)
        shapes.append(polys)
    return shapes


def test_random_integer_polygons_agree_with_jts(spark):
    """Property: validity equals JTS, and the repair is valid with the winding-rule area.

    The area oracle is the brute-force strip computation, since for rings that
    cross themselves the direction rule (signed area) can differ from the one a
    geometry library picks; where all rings are simple JTS must agree as well.
    """
    shapes = _random_shapes(160, seed=7)
    df = _frame(spark, shapes).cache()
    valid = {r.fid: r.is_valid for r in GV.validity(df).collect()}
    jts = Jts(spark)
    for i, shape in enumerate(shapes):
        assert valid[i] == jts.is_valid(shape), (i, shape)
    invalid = df.filter(F.col("fid").isin([i for i, v in valid.items() if not v]))
    fixed = GR.repair(invalid).cache()
    again = {r.fid: r.is_valid for r in GV.validity(fixed).collect()}
    for r in fixed.collect():
        expected = winding_area(shapes[r.fid])
        assert abs(r.area - expected) <= 1e-9 * max(1.0, expected), (r.fid, shapes[r.fid], r.area, expected)
        assert again[r.fid], (r.fid, shapes[r.fid])


def test_repair_of_hand_cases(spark):
    names = [n for n in sorted(CASES) if CASES[n][1] not in (None,)]
    df = _frame(spark, [CASES[n][0] for n in names])
    jts = Jts(spark)
    out = {r.fid: r for r in GR.repair(df).collect()}
    again = {r.fid: r.is_valid for r in GV.validity(GR.repair(df)).collect()}
    for i, name in enumerate(names):
        expected = jts.buffer_area(CASES[name][0])
        assert abs(out[i].area - expected) <= 1e-9 * max(1.0, expected), name
        assert again[i], name
    bowtie = out[names.index("bowtie")]
    assert abs(bowtie.area - 1.0) < 1e-12 and len(bowtie.geometry) == 1
    assert out[names.index("collapsed")].geometry == []


def test_self_intersections_and_connectivity_counts(spark):
    names = ["bowtie", "hole_touch_twice", "hole_crosses_shell", "square", "nan_vertex"]
    df = _frame(spark, [CASES[n][0] for n in names])
    counts = {r.fid: (r.bad_pairs, r.ring_crossings) for r in GV.self_intersections(df).collect()}
    assert counts[0] == (1, 0)
    assert counts[2] == (0, 2)
    assert counts[3] == (0, 0)
    assert 4 not in counts
    conn = {(r.fid, r.part_idx): (r.touches, r.connected) for r in GV.interior_connectivity(df).collect()}
    assert conn[(1, 0)] == (3, False)
    assert conn[(3, 0)] == (0, True)


@pytest.mark.parametrize("which", ["odd"])
def test_decoded_features_agree_with_jts(spark, which):
    from boundqa.plans import archives, geometry
    from tests.conftest import data_dir
    root = data_dir(which)
    shapes = {(r.release, r.rel_path, r.feature_idx): r.geometry for r in archives.feature_scan(spark, root).collect()}
    got = {(r.release, r.rel_path, r.feature_idx): r.is_valid for r in geometry.geometry_validity(spark, root).collect()}
    jts = Jts(spark)
    for key, g in shapes.items():
        if g is None:
            assert got[key] is None
            continue
        plain = [[[(p.x, p.y) for p in ring] for ring in poly] for poly in g]
        assert got[key] == jts.is_valid(plain), key


def test_pair_search_is_an_equi_join(spark):
    """The edge pair search joins on (feature, cell): no cartesian product or nested loop."""
    df = _frame(spark, [CASES["bowtie"][0], CASES["nested_holes"][0]])
    edges = GV.edge_rows(GV.ring_rows(df))
    plan = GV.edge_pairs(edges)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_parts_that_share_vertices_agree_with_jts(spark):
    rng = random.Random(4)
    corners = [(x, y) for x in range(5) for y in range(5)]
    shapes = []
    for _ in range(300):
        parts = [rng.sample(corners, rng.choice([3, 4])) for _ in range(2)]
        shapes.append([[ring + ring[:1]] for ring in parts])
    got = {r.fid: r.is_valid for r in GV.validity(_frame(spark, shapes)).collect()}
    jts = Jts(spark)
    expected = {i: jts.is_valid(shape) for i, shape in enumerate(shapes)}
    assert 0 < sum(expected.values()) < len(shapes)
    assert got == expected


def test_long_border_does_not_crowd_the_search(spark):
    """Four times the coast edges beside one long edge give about four times the pairs to compare."""
    def compared(n):
        coast = [(-180 + 360 * i / n, 50 + (i * 7919 % 101) * 9 / n) for i in range(n + 1)]
        sides = GV.placed_pairs(GV.edge_rows(GV.ring_rows(_frame(spark, [[[coast + coast[:1]]]]))))
        return sides[0].join(sides[1].select("fid", "level", "cx", "cy"), ["fid", "level", "cx", "cy"]).count()

    assert compared(8_000) < 6 * compared(2_000)


def test_features_searched_whole_or_spread_over_tasks_give_the_same_pairs(spark):
    zigzag = [(i % 2, i) for i in range(6_001)]  # all edges lie above each other, too many to search at once
    crowd = zigzag + [(-9, 6_000), (2, 2_999.5), (-9, 0), (0, 0)]
    df = _frame(spark, [*(CASES[n][0] for n in sorted(CASES)), *_random_shapes(60, seed=3), [[crowd]]])

    def apart(pairs):
        neighbours = "p1 = p2 and r1 = r2 and (k2 - k1 = 1 or k1 = 0 and k2 = n1 - 1)"
        # Values as text, in which unset coordinates equal each other.
        return sorted(map(str, pairs.where(f"not ({neighbours}) or kind = 3").collect()))

    n = df.count()
    structure, pairs = GV.contacts(df)
    assert structure.count() == n
    expected = apart(GV.edge_pairs(materialize(GV.edge_rows(materialize(GV.ring_rows(df))))))
    assert apart(pairs) == expected and any(f"fid={n - 1}," in row for row in expected)


def test_validity_of_single_rings_moves_no_edges_between_tasks(spark):
    """Edges of 3,000 rings would be 300,000 rows; what is exchanged stays in proportion to the features."""
    ring = [(math.cos(i * math.pi / 50), math.sin(i * math.pi / 50)) for i in range(100)]
    df = _frame(spark, [[[ring + ring[:1]]]]).select("geometry").crossJoin(spark.range(3_000).withColumnRenamed("id", "fid"))
    structure, pairs = GV.contacts(df)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert structure.count() == 3_000 and pairs.count() == 0
    assert "Exchange" not in plan and "Join" not in plan


def test_few_invalid_features_are_found_without_moving_geometry(spark):
    from boundqa.plans import geometry as PG
    rows = _frame(spark, [CASES["square"][0], CASES["bowtie"][0]]).selectExpr(
        "'r' as release", "'p' as rel_path", "cast(fid as int) as feature_idx", "fid", "geometry")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = PG.chosen_features(rows, rows.where("fid = 1").select("release", "rel_path", "feature_idx"))
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert [r.fid for r in found.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_places_of_rings_are_found_alike_in_features_searched_whole_or_spread_over_tasks(spark):
    zigzag = [(i % 2, i) for i in range(6_001)] + [(-9, 6_000), (-9, 0), (0, 0)]  # too crowded to search at once
    square = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]

    def moved(x, y, side):
        return [(x + side * a, y + side * b) for a, b in square]

    shapes = []
    for shell in (zigzag, moved(-9, 0, 6_000)):
        shapes += [[[shell, moved(-8, 9, 2)]], [[shell, moved(-99, 9, 2)]], [[shell, moved(-8, 9, 4), moved(-7, 10, 1)]],
                   [[shell], [moved(-8, 9, 2)]], [[shell, moved(-8, 9, 4)], [moved(-7, 10, 1)]]]
    df = _frame(spark, shapes)
    assert [r.crowded for r in GV.contacts(df)[0].orderBy("fid").collect()] == [True] * 5 + [False] * 5
    assert [r.reason for r in GV.validity(df).orderBy("fid").collect()] == [
        None, "hole_outside_shell", "nested_holes", "nested_shells", None] * 2


def test_repair_finds_edges_that_meet_without_moving_them_between_tasks(spark):
    edges, pairs = GR.meeting_edges(_frame(spark, [CASES["bowtie"][0]]))
    assert edges.count() == 4 and pairs.count() == 1
    assert all(move not in pairs._jdf.queryExecution().executedPlan().toString() for move in ("Exchange", "Join"))


def test_repaired_polygons_are_put_together_in_batches_of_features(spark):
    """Many small features share a batch instead of each being a Python group of its own."""
    corners = [(0, 0), (4, 0), (4, 4), (0, 4)], [(1, 1), (1, 2), (2, 2), (2, 1)]
    edges = [(fid, *map(float, a + b)) for fid in range(2) for ring in corners[:2 - fid] for a, b in zip(ring, ring[1:] + ring[:1])]
    shapes = GR.assembled(spark.createDataFrame(edges, "fid bigint, x1 double, y1 double, x2 double, y2 double"))
    assert "InPandas" not in shapes._jdf.queryExecution().executedPlan().toString()
    assert {r.fid: [[len(ring) for ring in part] for part in r.geometry] for r in shapes.collect()} == {0: [[5, 5]], 1: [[5]]}


def test_corrected_features_are_dealt_out_once(spark):
    from boundqa.plans import geometry as PG
    key = "'r' as release", "'p' as rel_path", "cast(fid as int) as feature_idx"
    shapes = _frame(spark, [CASES["square"][0], CASES["bowtie"][0], CASES["spike"][0], CASES["nested_parts"][0]])
    features = shapes.selectExpr(*key, "if(fid = 2, null, geometry) as geometry")
    status = shapes.selectExpr(*key, "element_at(array('valid', 'fixable', 'unreadable', 'unfixable'), cast(fid as int) + 1) as status",
                               "if(fid = 1, array(), null) as repaired_geometry")
    found = PG.export_in_order(features, status.withColumn("repaired_geometry", F.col("repaired_geometry").cast(GEOMETRY_TYPE)))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(str, found.collect())) == sorted(map(str, PG.export_of(features, status).collect()))


def test_kept_boundaries_are_found_alike_in_features_searched_whole_or_spread_over_tasks(spark):
    rng = random.Random(1)
    rows = {}
    for fid in range(60):
        for _ in range(rng.randint(1, 30)):
            ends = {(float(rng.randint(0, 6)), float(rng.randint(0, 6))) for _ in range(2)}  # (y, x)
            if len(ends) == 2:
                (loy, lox), (hiy, hix) = sorted(ends)
                rows[fid, lox, loy, hix, hiy] = rng.choice([-2, -1, 1, 2])
    segments = spark.createDataFrame([(*k, net) for k, net in rows.items()],
                                     "fid bigint, lox double, loy double, hix double, hiy double, net bigint")
    found = GR.boundaries(segments)
    assert found.count() > 60 and "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, GR.kept_boundary(segments).collect()))


def test_features_with_too_many_segments_beside_each_other_are_left_to_the_join(monkeypatch):
    monkeypatch.setattr(windings, "MOST_PAIRS", 20)
    segments = [[{"lox": x, "loy": 0.0, "hix": x, "hiy": 1.0, "net": 1} for x in range(n)] for n in (5, 4)]
    kind = pa.list_(pa.struct([*((c, pa.float64()) for c in ("lox", "loy", "hix", "hiy")), ("net", pa.int64())]))
    found = windings.boundaries(pa.array([1, 2]), pa.array(segments, kind)).to_pylist()
    assert [(row["crowded"], len(row["edges"])) for row in found] == [(True, 0), (False, 1)]
