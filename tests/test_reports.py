"""Written reports: every text comes back unchanged, from the location that is returned."""

import os

from boundqa.plans import verdicts


def test_report_texts_and_locations_round_trip(spark, tmp_path):
    texts = [None, "", " ", '"', '""', "a,b", ' "x" ', "two\nlines", "back\\slash", "\\", "ends with \\", "é", "NULL"]
    releases = ["plain", "a:b", "50%", "x=y", "with space", "q?#'[1]"]
    columns = [c for c in verdicts.REPORT_COLUMNS if c not in ("release", "row_id")]
    rows = [(release, i, *[text] * len(columns)) for release in releases for i, text in enumerate(texts)]
    schema = "release string, row_id bigint, " + ", ".join(f"{c} string" for c in columns)
    report = spark.createDataFrame(rows, schema)
    places = {r.release: r.location for r in verdicts.write_report(report, str(tmp_path / "report")).collect()}
    assert sorted(places) == sorted(releases) and all(os.path.isdir(p) for p in places.values()), places
    back = verdicts.read_report(spark, str(tmp_path / "report")).select("release", "row_id", *columns).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
