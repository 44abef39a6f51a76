"""Manifests read from workbook files that are made in the test."""

import io
import warnings
import zipfile

import pytest

from boundqa.functions.workbook import first_sheet
from boundqa.plans import manifest
from boundqa.sources.tables import read_table
from tests.conftest import data_dir

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINK = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(sheet: str, shared: str | None = None, target: str = "worksheets/sheet2.xml") -> bytes:
    """A made-up workbook whose first sheet is stored second."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} {LINK}><sheets><sheet name="a" r:id="two"/><sheet name="b" r:id="one"/>'
                                      "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships><Relationship Id="one" Target="worksheets/sheet1.xml"/>'
                                                 f'<Relationship Id="two" Target="{target}"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>")
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
    return out.getvalue()


def inline(reference: str, text: str) -> str:
    return f'<c r="{reference}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


SHEET = ('<row r="1">' + inline("A1", "Boundary Year") + '<c r="C1" t="s"><v>0</v></c>' + inline("AB1", "Notes") + "</row>"
         '<row r="2"><c r="A2"><v>2019.0</v></c><c r="C2" t="s"><v>1</v></c><c r="AB2"><v>7</v></c></row>'
         '<row r="5"><c r="A5"><v>1.5</v></c>' + inline("C5", " two\nlines_x000D_ &amp; é ") + "</row>"
         '<row r="6"><c r="A6" s="3"/><c r="C6" t="b"><v>1</v></c></row><row r="7"><c r="A7" s="3"/></row>')
SHARED = ("<si><t>License</t></si><si><r><rPr><b/></rPr><t>Public </t></r><r><t>Domain</t></r>"
          "<rPh><t>hint</t></rPh></si>")


@pytest.mark.parametrize("target", ["worksheets/sheet2.xml", "/xl/worksheets/sheet2.xml"])
def test_cells_by_header(target):
    assert first_sheet(workbook(SHEET, SHARED, target)) == [
        {"Boundary Year": "2019", "License": "Public Domain", "Notes": "7"}, {}, {},
        {"Boundary Year": "1.5", "License": " two\nlines\r & é "}, {"License": "TRUE"}]
    assert first_sheet(workbook("")) == first_sheet(workbook('<row r="1">' + inline("A1", "License") + "</row>")) == []


def test_first_workbook_counts_and_unreadable_ones_are_reported(spark, tmp_path):
    good = workbook(SHEET, SHARED)
    files = [("a", "metadata/a.xlsx", good), ("a", "metadata/a (1).xlsx", workbook("")), ("b", "metadata/b.xlsx", good[:200]),
             ("b", "metadata/b2.xlsx", good), ("c", "metadata/c.xlsx", good), ("d", "metadata/d.xlsx", b"")]
    spark.createDataFrame(files, "release string, workbook string, content binary").write.parquet(
        str(tmp_path / "workbooks.parquet"))
    with pytest.warns(UserWarning, match="2 workbooks"):
        rows = manifest.workbook_load(spark, str(tmp_path), str(tmp_path / "problems")).collect()
    assert [(r.release, r.row_id, r.license, r.boundary_year, r.file_name) for r in sorted(rows)] == [
        ("c", 0, "Public Domain", "2019", None), ("c", 1, None, None, None), ("c", 2, None, None, None),
        ("c", 3, " two\nlines\r & é ", "1.5", None), ("c", 4, "TRUE", None, None)]
    problems = spark.read.csv(str(tmp_path / "problems"), header=True).collect()
    assert sorted((r.release, r.workbook) for r in problems) == [("b", "metadata/b.xlsx"), ("d", "metadata/d.xlsx")]


def test_workbooks_mostly_agree_with_the_table_ingested_earlier(spark):
    root = data_dir("sf0.01")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        new = {(r.release, r.row_id): r for r in manifest.workbook_load(spark, root).collect()}
    old = [r for r in manifest.manifest_load(spark, root).collect()
           if r.release in {release for release, _ in new}]
    same = sum(new.get((r.release, r.row_id)) == r for r in old)
    assert new and same > 0.5 * len(old)
    assert {r.release for r in read_table(spark, root, "workbooks").collect()} >= {release for release, _ in new}
