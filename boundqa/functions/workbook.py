"""Reading the first sheet of an Office Open XML workbook (.xlsx) in memory.

Runs inside Spark tasks (see ``boundqa.sources.workbooks``).  The parts are those
of the published ECMA-376 standard: the workbook lists its sheets in order, a
relations part names their files, and cells hold text of their own, numbers, or
places in a table of shared texts.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _name(element) -> str:
    return element.tag.rpartition("}")[2]


def _children(element, name: str) -> list:
    return [child for child in element if _name(child) == name]


def _attribute(element, name: str) -> str | None:
    """An attribute by its local name, whatever its namespace."""
    return next((value for key, value in element.attrib.items() if key.rpartition("}")[2] == name), None)


def _text(element) -> str:
    """The text of a shared or inline string: its own or that of its formatted runs, without phonetic hints."""
    parts = [t.text or "" for child in element if _name(child) in ("t", "r")
             for t in ([child] if _name(child) == "t" else _children(child, "t"))]
    return ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(parts))


def _number(text: str) -> str:
    """A stored number as people write it: whole ones as plain digits, others in the shortest form."""
    try:
        value = Decimal(text)
        return format(value.quantize(Decimal(1)), "f") if value == value.to_integral_value() else repr(float(text))
    except (InvalidOperation, ValueError):
        return text


def _column(reference: str) -> int:
    column = 0
    for letter in reference.rstrip("0123456789"):
        column = 26 * column + ord(letter) - 64
    return column


def _value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return next((_text(part) for part in _children(cell, "is")), None)
    text = next((v.text for v in _children(cell, "v")), None)
    if text is None:
        return None
    if kind == "s":
        return shared[int(text)]
    if kind == "b":
        return "TRUE" if text == "1" else "FALSE"
    return _number(text) if kind == "n" else ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def first_sheet(content: bytes) -> list[dict[str, str]]:
    """The rows below the header of the workbook's first sheet, each as its non-empty cells by header text.

    Rows that the file leaves out, as they are empty, come as empty ones; those
    after the last value don't.  Of equal headers the leftmost counts.  Raises if
    the file is no readable workbook.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as parts:
        sheets = next(iter(_children(ElementTree.fromstring(parts.read("xl/workbook.xml")), "sheets")))
        relation = _attribute(sheets[0], "id")
        targets = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(parts.read("xl/_rels/workbook.xml.rels"))}
        path = posixpath.normpath(posixpath.join("/xl", targets[relation])).lstrip("/")
        shared = []
        if "xl/sharedStrings.xml" in parts.namelist():
            shared = [_text(entry) for entry in ElementTree.fromstring(parts.read("xl/sharedStrings.xml"))]
        sheet = ElementTree.fromstring(parts.read(path))
    rows: dict[int, dict[int, str]] = {}
    at = 0
    for row in (row for data in _children(sheet, "sheetData") for row in data):
        at = int(row.get("r", at + 1))
        column, cells = 0, {}
        for cell in row:
            column = _column(cell.get("r")) if cell.get("r") else column + 1
            value = _value(cell, shared)
            if value:
                cells[column] = value
        if cells:
            rows[at] = cells
    if not rows:
        return []
    top = min(rows)
    header = {}
    for column in sorted(rows[top], reverse=True):
        header[rows[top][column]] = column
    return [{name: rows[i][column] for name, column in header.items() if column in rows.get(i, {})}
            for i in range(top + 1, max(rows) + 1)]
