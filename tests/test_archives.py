"""Archive decoding on archives built in the test, covering the damaged cases."""

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boundqa.functions.shapefile import ROLES, assign_holes, read_layer
from boundqa.plans import archives as P
from boundqa.plans import geometry as PG
from boundqa.plans import verdicts as PV
from boundqa.sources import archives as A
from tests import shapes as S

SQ = S.square


def _cases():
    nan = float("nan")
    island = [SQ(0, 0, 10), SQ(1, 1, 8, clockwise=False), SQ(3, 3, 4), SQ(4, 4, 2, clockwise=False),
              SQ(20, 20, 1, clockwise=False)]
    return {
        "ADM0/AAA_ADM0.zip": S.archive("AAA_ADM0", [[SQ(0, 0, 4), SQ(1, 1, 1, clockwise=False)], None]),
        # Made up for the test: an HTML error page saved under a .zip name.
        "ADM1/BBB_ADM1.zip": b"<html><head><title>Quota exceeded</title></head></html>",
        "ADM1/CCC_ADM1.zip": b"",
        "ADM2/DDD_ADM2.zip": S.corrupt(S.archive("DDD_ADM2", [[SQ(0, 0, 1)]])),
        "ADM0/EEE_ADM0.zip": S.archive("EEE_ADM0", [[SQ(0, 0, 1)]], prj=None),
        "ADM0/FFF_ADM0.zip": S.archive("FFF_ADM0", [[SQ(0, 0, 1)]], prj=S.NAD83_PRJ),
        "ADM0/GGG_ADM0.zip": S.archive("GGG_ADM0", [[SQ(1e6, 1e6, 1e5)]], prj=S.MERCATOR_PRJ),
        "ADM0/HHH_ADM0.zip": S.archive("HHH_ADM0", [[SQ(0, 0, 1)]], folder="HHH_ADM0/"),
        "ADM0/III_ADM0.zip": S.truncated("III_ADM0", [[SQ(0, 0, 1)], [SQ(2, 2, 1)]]),
        "ADM0/JJJ_ADM0.zip": S.archive("JJJ_ADM0", []),
        "ADM0/KKK_ADM0.zip": S.archive("KKK_ADM0", [[SQ(179, 0, 1 + 1e-12)], [SQ(400, 0, 1)]], prj=S.EPSG_PRJ,
                                       extra={"__MACOSX/._KKK_ADM0.shp": b"\x00\x05"}),
        "ADM0/LLL_ADM0.zip": S.archive("LLL_ADM0", [[SQ(179, 0, 1 + 1e-9)]]),
        "ADM0/MMM_ADM0.zip": S.archive("MMM_ADM0", [[[(0, 0), (0, 1), (nan, 1), (1, 0), (0, 0)]]]),
        "ADM0/NNN_ADM0.zip": S.archive("NNN_ADM0", [island]),
        "ADM0/OOO_ADM0.zip": S.archive("OOO_ADM0", [[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]], None,
                                                    [SQ(5, 5, 1)]]),
    }


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    cases = _cases()
    table = pa.table({
        "release": ["rel"] * len(cases),
        "rel_path": list(cases),
        "content": pa.array(list(cases.values()), pa.binary()),
    })
    pq.write_table(table, os.path.join(folder, "archives.parquet"))
    return str(folder)


def _by_path(df):
    return {r.rel_path: r for r in df.collect()}


def test_layer_scan(spark, root):
    got = {p: (r.shp_member, r.prj_present, r.is_wgs84, r.n_features, r.read_error)
           for p, r in _by_path(P.layer_scan(spark, root)).items()}
    assert got == {
        "ADM0/AAA_ADM0.zip": ("AAA_ADM0.shp", True, True, 2, None),
        "ADM1/BBB_ADM1.zip": (None, False, None, None, "not_zip"),
        "ADM1/CCC_ADM1.zip": (None, False, None, None, "not_zip"),
        "ADM2/DDD_ADM2.zip": ("DDD_ADM2.shp", True, True, None, "corrupt"),
        "ADM0/EEE_ADM0.zip": ("EEE_ADM0.shp", False, None, 1, "no_prj"),
        "ADM0/FFF_ADM0.zip": ("FFF_ADM0.shp", True, False, 1, None),
        "ADM0/GGG_ADM0.zip": ("GGG_ADM0.shp", True, False, 1, None),
        "ADM0/HHH_ADM0.zip": (None, False, None, None, "no_layer"),
        "ADM0/III_ADM0.zip": ("III_ADM0.shp", True, True, None, "no_layer"),
        "ADM0/JJJ_ADM0.zip": ("JJJ_ADM0.shp", True, True, 0, "no_features"),
        "ADM0/KKK_ADM0.zip": ("KKK_ADM0.shp", True, True, 2, None),
        "ADM0/LLL_ADM0.zip": ("LLL_ADM0.shp", True, True, 1, None),
        "ADM0/MMM_ADM0.zip": ("MMM_ADM0.shp", True, True, 1, None),
        "ADM0/NNN_ADM0.zip": ("NNN_ADM0.shp", True, True, 1, None),
        "ADM0/OOO_ADM0.zip": ("OOO_ADM0.shp", True, True, 3, None),
    }


def test_members_and_zip_codes(spark, root):
    members = {}
    for r in P.archive_members(spark, root).collect():
        members.setdefault(r.rel_path, []).append((r.member, r.size, r.error))
    assert members["ADM1/BBB_ADM1.zip"] == [(None, None, "not_zip")]
    assert members["ADM1/CCC_ADM1.zip"] == [(None, None, "not_zip")]
    assert members["ADM2/DDD_ADM2.zip"][0] == ("DDD_ADM2.shp", None, "corrupt")
    assert all(e is None for _, _, e in members["ADM2/DDD_ADM2.zip"][1:])
    assert [m for m, _, _ in members["ADM0/KKK_ADM0.zip"]][-1] == "__MACOSX/._KKK_ADM0.shp"
    codes = {p: r.code for p, r in _by_path(P.zip_check(spark, root)).items()}
    assert codes["ADM1/BBB_ADM1.zip"] == codes["ADM1/CCC_ADM1.zip"] == "ZIP_INVALID"
    assert codes["ADM2/DDD_ADM2.zip"] == "ZIP_CORRUPT"
    assert codes["ADM0/AAA_ADM0.zip"] is None


def test_features_envelopes_and_bounds(spark, root):
    feats = {(r.rel_path, r.feature_idx): r for r in P.feature_scan(spark, root).collect()}
    a0 = feats[("ADM0/AAA_ADM0.zip", 0)]
    assert a0.geom_type == "Polygon" and len(a0.geometry) == 1 and len(a0.geometry[0]) == 2
    assert a0.n_vertices == 10
    assert feats[("ADM0/AAA_ADM0.zip", 1)].geometry is None
    assert feats[("ADM0/NNN_ADM0.zip", 0)].geom_type == "MultiPolygon"
    assert not any(p == "ADM0/III_ADM0.zip" for p, _ in feats)
    bounds = {p: r.out_of_bounds for p, r in _by_path(P.bounds_check(spark, root)).items()}
    assert bounds["ADM0/KKK_ADM0.zip"] is False
    assert bounds["ADM0/LLL_ADM0.zip"] is True
    assert bounds["ADM0/MMM_ADM0.zip"] is True
    assert bounds["ADM0/GGG_ADM0.zip"] is True
    assert bounds["ADM0/AAA_ADM0.zip"] is False
    every = {p: r.out_of_bounds for p, r in _by_path(P.bounds_check_all(spark, root)).items()}
    assert every["ADM0/KKK_ADM0.zip"] is True
    env = {(r.rel_path, r.feature_idx): r for r in P.feature_envelope(spark, root).collect()}
    m = env[("ADM0/MMM_ADM0.zip", 0)]
    assert m.xmin != m.xmin and m.xmax != m.xmax and (m.ymin, m.ymax) == (0.0, 1.0)
    assert env[("ADM0/AAA_ADM0.zip", 1)].xmin is None


def test_hole_assignment(spark, root):
    roles = {r.ring_no: (r.role, r.shell_no) for r in P.hole_assignment(spark, root).collect()
             if r.rel_path == "ADM0/NNN_ADM0.zip"}
    assert roles == {0: ("shell", 0), 1: ("hole", 0), 2: ("shell", 2), 3: ("hole", 2), 4: ("promoted", 4)}


def test_ring_structure(spark, root):
    rows = {(r.rel_path, r.feature_idx, r.part_idx, r.ring_idx): r for r in P.ring_structure_check(spark, root).collect()}
    m = rows[("ADM0/MMM_ADM0.zip", 0, 0, 0)]
    assert (m.n_points, m.finite, m.closed, m.enough_points) == (5, False, True, True)
    a = rows[("ADM0/AAA_ADM0.zip", 0, 0, 1)]
    assert (a.n_points, a.finite, a.closed, a.enough_points) == (5, True, True, True)


def test_status_scan_and_verdicts(spark, root):
    status = {(r.rel_path, r.feature_idx): r.status for r in PG.feature_status(spark, root).collect()}
    assert status[("ADM0/OOO_ADM0.zip", 0)] == "fixable"
    assert status[("ADM0/OOO_ADM0.zip", 1)] == "unreadable"
    assert status[("ADM0/OOO_ADM0.zip", 2)] == "valid"
    assert status[("ADM0/MMM_ADM0.zip", 0)] == "fixable"
    verdicts = {p: (list(r.errors), r.warning) for p, r in _by_path(PV.archive_verdict(spark, root)).items()}
    assert verdicts["ADM1/BBB_ADM1.zip"] == (["ZIP_INVALID"], None)
    assert verdicts["ADM2/DDD_ADM2.zip"] == (["ZIP_CORRUPT"], None)
    assert verdicts["ADM0/HHH_ADM0.zip"] == (["LAYER_CORRUPT"], None)
    assert verdicts["ADM0/EEE_ADM0.zip"] == (["LAYER_CORRUPT"], None)
    assert verdicts["ADM0/JJJ_ADM0.zip"] == (["LAYER_CORRUPT"], None)
    assert verdicts["ADM0/FFF_ADM0.zip"] == (["CRS_WRONG"], None)
    assert verdicts["ADM0/GGG_ADM0.zip"] == (["CRS_WRONG", "OUT_OF_BOUNDS"], None)
    assert verdicts["ADM0/LLL_ADM0.zip"] == (["OUT_OF_BOUNDS"], None)
    assert verdicts["ADM0/OOO_ADM0.zip"] == (["LAYER_CORRUPT"], "GEOMETRY_FIXABLE")
    assert verdicts["ADM0/AAA_ADM0.zip"] == (["LAYER_CORRUPT"], None)
    assert verdicts["ADM0/NNN_ADM0.zip"] == ([], None)


def test_many_archives_are_handed_on_in_small_batches():
    """An input batch of large archives isn't held decoded as a whole."""
    ring = [(float(i), float(i * i)) for i in range(50_000)]
    content = S.archive("AAA_ADM0", [[ring + ring[:1]]])
    batch = pa.RecordBatch.from_pydict({"release": ["r"] * 12, "rel_path": [str(i) for i in range(12)], "content": [content] * 12})
    found = list(A._decode_batches(iter([batch]), "features"))
    vertices = [sum(v or 0 for v in b.column("n_vertices").to_pylist()) for b in found]
    assert sum(vertices) == 12 * 50_001 and max(vertices) <= 200_000
    assert [v for b in found for v, kind in zip(b.column("rel_path").to_pylist(), b.column("kind").to_pylist())
            if kind == "feature"] == [str(i) for i in range(12)]


def test_holes_of_many_records_are_those_of_each():
    rng = random.Random(5)
    shapes = [[SQ(rng.randint(0, 8), rng.randint(0, 8), rng.randint(1, 8), clockwise=rng.random() < 0.5)
               for _ in range(rng.randint(1, 6))] for _ in range(400)]
    records = read_layer(S.archive("AAA_ADM0", shapes)).records
    runs = [run for _, run in records.pieces(300)]
    assert len(runs) > 5
    for some in (runs, [records]):
        found = A.feature_columns(some)["ring_roles"].to_pylist()
        assert [[(ROLES.index(r["role"]), r["shell_no"]) for r in roles] for roles in found] == [
            assign_holes([np.array(ring, float) for ring in shape]) for shape in shapes]


def test_archives_of_one_file_are_decoded_by_all_cores(spark, root):
    cores = spark.sparkContext.defaultParallelism
    assert len(P.decoded(spark, root).inputFiles()) >= cores
