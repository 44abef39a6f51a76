"""Findings per manifest row, what to correct, and the published dataset, on one small release made in the test."""

import json
from datetime import datetime

import pytest

from boundqa.plans import manifest, sql, verdicts
from boundqa.sources.tables import SCHEMAS
from tests import shapes as S
from tests.test_workbooks import inline, workbook

BOW_TIE = [[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]
SQUARE = S.square(0, 0, 4)
FIELDS = [("shapeName", 12), ("shapeISO", 3), ("shapeID", 8)]
URL, LICENSE = "https://licences.example.org/a", "Public Domain"
ARCHIVES = {
    "ADM0/AAA_ADM0.zip": S.archive("AAA_ADM0", [[SQUARE]], dbf=None, extra={
        "AAA_ADM0.DBF": S.attribute_table(FIELDS, [[" Ållé  x", "AAA", "A-1"]])}),
    "ADM1/AAA_ADM1.zip": S.archive("AAA_ADM1", [BOW_TIE, [S.square(0, 2, 2)], [S.square(2, 2, 2)]], dbf=S.attribute_table(
        FIELDS, [["One", "AAA", ""], ["Two", "AAA", "2"]])),
    "ADM0/BBB_ADM0.zip": S.archive("BBB_ADM0", [BOW_TIE, [SQUARE]], prj=None),
    "ADM1/BBB_ADM1.zip": S.archive("BBB_ADM1", [[S.square(179, 0, 2)], BOW_TIE], prj=S.NAD83_PRJ),
    # Made up for the test: a page of text under a .zip name.
    "ADM2/BBB_ADM2.zip": b"no zip",
}
ROWS = [(path.split("/")[1], path.split("/")[0]) for path in ARCHIVES] + [("CCC_ADM0.zip", "ADM0"), (None, "ADM1")]
AT = datetime(2024, 1, 2)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("release"))
    tables = {
        "manifests": [("r", "metadata/r.xlsx", i, name, level, "s", None, LICENSE, None, URL, URL, None, None, None, AT)
                      for i, (name, level) in enumerate(ROWS)],
        "release_files": [("r", path, False, len(content), AT) for path, content in ARCHIVES.items()],
        "archives": [("r", path, content) for path, content in ARCHIVES.items()] + [("s", "ADM0/X.zip", b"")],
        "countries": [("a", 1, "AAA"), ("b", 2, "BBB"), ("c", 3, "CCC")],
        "url_probes": [(URL, AT, 200, None, None, 5)],
        "workbooks": [], "release_requests": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


ERRORS = {0: [], 1: [], 2: ["LAYER_CORRUPT"], 3: ["CRS_WRONG", "OUT_OF_BOUNDS"], 4: ["ZIP_INVALID"], 5: ["ZIP_INVALID"],
          6: ["ZIP_INVALID"]}
WARNED = {1, 3}


def test_each_row_has_its_archives_verdict(spark, root):
    got = {r.row_id: r for r in verdicts.archive_check(spark, root).collect()}
    assert {i: list(r.errors) for i, r in got.items()} == ERRORS
    assert {i for i, r in got.items() if r.warning == "GEOMETRY_FIXABLE"} == WARNED  # row 2's fixable feature was never reached


def test_corrections_name_their_cause(spark, root):
    rows = {(r.row_id, r.code): r for r in verdicts.correction_list(spark, root).collect()}
    archive = {(i, code) for i, codes in ERRORS.items() for code in codes} | {(i, "GEOMETRY_FIXABLE") for i in WARNED}
    rules = {(i, code) for i in (5, 6) for code in ("FILE_MISSING", "STAGING")} | {(6, "NAME_LENGTH"), (6, "ISO_UNKNOWN")}
    assert rows.keys() == archive | rules and all(r.message for r in rows.values())
    outside = rows[3, "OUT_OF_BOUNDS"]
    assert (outside.xmin, outside.ymin, outside.xmax, outside.ymax) == (179, 0, 181, 2) and "181.0" in outside.message
    assert rows[3, "CRS_WRONG"].value == S.NAD83_PRJ and rows[5, "FILE_MISSING"].value == "ADM0/CCC_ADM0.zip"
    assert rows[1, "GEOMETRY_FIXABLE"].feature_idx == 0 and rows[3, "GEOMETRY_FIXABLE"].feature_idx == 1
    assert rows[2, "LAYER_CORRUPT"].value == "ADM0/BBB_ADM0.zip" and rows[6, "ZIP_INVALID"].value is None


def test_findings_in_long_and_wide_form(spark, root):
    long = {(r.row_id, r.code, r.severity, r.position) for r in verdicts.archive_findings(spark, root).collect()}
    assert long == {(i, code, "error", n) for i, codes in ERRORS.items() for n, code in enumerate(codes)} | {
        (i, "GEOMETRY_FIXABLE", "warning", None) for i in WARNED}
    for r in verdicts.issue_pivot(spark, root).collect():
        assert {c for c in ("layer_corrupt", "crs_wrong", "out_of_bounds", "zip_invalid") if r[c]} == {
            c.lower() for c in ERRORS[r.row_id]} and (r.geometry_fixable != "") == (r.row_id in WARNED)


def test_corrected_and_new_findings(spark, tmp_path):
    header = "".join(inline(f"{c}1", name) for c, name in zip("ABCD", ["Processed File Name", "Boundary Level", "Source 1", "License"]))
    now = [("BBB_ADM0.zip", "ADM0", "s", "Other"), ("AAA_ADM0.zip", "ADM0", "s", LICENSE)]
    sheet = f'<row r="1">{header}</row>' + "".join(
        f'<row r="{i}">' + "".join(inline(f"{c}{i}", v) for c, v in zip("ABCD", row)) + "</row>" for i, row in enumerate(now, 2))
    old = [("AAA_ADM0.zip", "ADM0", None, LICENSE), ("BBB_ADM0.zip", "ADM0", "s", "none"), ("BBB_ADM0.zip", "ADM0", "s", "none")]
    tables = {
        "manifests": [(release, "m.xlsx", i, name, level, source, None, given, None, URL, URL, None, None, None, AT)
                      for release in ("r", "broken", "gone") for i, (name, level, source, given) in enumerate(old)],
        "workbooks": [("r", "m.xlsx", workbook(sheet)), ("broken", "m.xlsx", b"")],
        "release_files": [("r", f"ADM0/{c}_ADM0.zip", False, 1, AT) for c in ("AAA", "BBB")],
        "countries": [("a", 1, "AAA"), ("b", 2, "BBB")], "url_probes": [(URL, AT, 200, None, None, 5)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.warns(UserWarning, match="1 workbooks"):
        got = {tuple(r) for r in manifest.correction_progress(spark, str(tmp_path)).collect()}
    a, b = (("r", f"{c}_ADM0.zip", "ADM0") for c in ("AAA", "BBB"))
    assert got == {(*a, "SOURCE_MISSING", 1, 0), (*b, "LICENSE_UNKNOWN", 2, 0), (*b, "STAGING", 1, 0), (*b, "LICENSE_DETAIL", 0, 1),
                   *{(*k, rule, 0, 1) for k in (a, b) for rule in ("LICENSE_URL", "SOURCE_URL")}}


def test_checks_and_decoders_in_sql(spark, root):
    health = {r.release: tuple(r)[1:] for r in sql.archive_health_by_release(spark, root).collect()}
    assert health == {"r": (5, 4 + 4 + 3 + 4, 1, 2), "s": (1, 0, 1, None)}
    found = spark.sql("SELECT code, count(*) AS n FROM archive_findings GROUP BY code").collect()
    assert {r.code: r.n for r in found}["ZIP_INVALID"] == 3
    shapes = spark.sql("SELECT a.rel_path, f.* FROM archives a, LATERAL zip_features(a.content) f").collect()
    assert {(r.rel_path, r.feature_idx) for r in shapes} == {
        (path, i) for path, n in zip(ARCHIVES, (1, 3, 2, 2, 0)) for i in range(n)}
    first = next(r for r in shapes if r.rel_path == "ADM0/AAA_ADM0.zip")
    assert first.geom_type == "Polygon" and first.n_vertices == 5 and tuple(first.geometry[0][0][1]) == (0.0, 4.0)
