"""Writing small polygon shapefiles and zip archives for tests.

The archives built here are made up for the tests; the writer follows the
published ESRI Shapefile Technical Description (big-endian headers, little-endian
record contents) independently of the package's reader.
"""

from __future__ import annotations

import io
import struct
import zipfile

WGS84_PRJ = ('GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
             'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]')
EPSG_PRJ = ('GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563,AUTHORITY["EPSG","7030"]],'
            'AUTHORITY["EPSG","6326"]],PRIMEM["Greenwich",0,AUTHORITY["EPSG","8901"]],'
            'UNIT["degree",0.0174532925199433,AUTHORITY["EPSG","9122"]],AUTHORITY["EPSG","4326"]]')
NAD83_PRJ = ('GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",SPHEROID["GRS_1980",6378137.0,'
             '298.257222101]],PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]')
MERCATOR_PRJ = ('PROJCS["WGS_1984_Web_Mercator_Auxiliary_Sphere",GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",'
                'SPHEROID["WGS_1984",6378137.0,298.257223563]],PRIMEM["Greenwich",0.0],'
                'UNIT["Degree",0.0174532925199433]],PROJECTION["Mercator_Auxiliary_Sphere"],UNIT["Meter",1.0]]')


def _record(rings) -> bytes:
    if rings is None:
        return struct.pack("<i", 0)
    pts = [p for r in rings for p in r]
    xs = [p[0] for p in pts] or [0.0]
    ys = [p[1] for p in pts] or [0.0]
    body = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    start = 0
    for r in rings:
        body += struct.pack("<i", start)
        start += len(r)
    for x, y in pts:
        body += struct.pack("<2d", x, y)
    return body


def shapefile(records) -> tuple[bytes, bytes]:
    """(.shp, .shx) bytes for a list of records, each a list of rings or None (null shape)."""
    bodies = [_record(r) for r in records]
    shp_len = 100 + sum(8 + len(b) for b in bodies)
    shx_len = 100 + 8 * len(bodies)

    def header(length):
        return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length // 2) + struct.pack("<2i", 1000, 5)
                + struct.pack("<8d", 0, 0, 0, 0, 0, 0, 0, 0))

    shp, shx, offset = header(shp_len), header(shx_len), 100
    for i, b in enumerate(bodies):
        shp += struct.pack(">2i", i + 1, len(b) // 2) + b
        shx += struct.pack(">2i", offset // 2, len(b) // 2)
        offset += 8 + len(b)
    return shp, shx


def attribute_table(fields: list[tuple[str, int]], rows: list[list[str]]) -> bytes:
    """A dBASE table of text fields (name, width), padded with spaces."""
    width = 1 + sum(w for _, w in fields)
    head = b"".join(struct.pack("<11sc4xB15x", name.encode(), b"C", w) for name, w in fields)
    body = b"".join(b" " + b"".join(v.encode().ljust(w) for v, (_, w) in zip(row, fields)) for row in rows)
    return struct.pack("<4BIHH20x", 3, 126, 1, 1, len(rows), 33 + len(head), width) + head + b"\r" + body + b"\x1a"


def archive(stem: str, records, prj: str | None = WGS84_PRJ, folder: str = "", extra=None,
            dbf: bytes | None = b"\x03" + b"\x00" * 31) -> bytes:
    """Zip bytes with <stem>.shp/.shx (and .dbf and .prj) holding the given records."""
    shp, shx = shapefile(records)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(f"{folder}{stem}.shp", shp)
        z.writestr(f"{folder}{stem}.shx", shx)
        if dbf is not None:
            z.writestr(f"{folder}{stem}.dbf", dbf)
        if prj is not None:
            z.writestr(f"{folder}{stem}.prj", prj)
        for name, data in (extra or {}).items():
            z.writestr(name, data)
    return buf.getvalue()


def corrupt(content: bytes) -> bytes:
    """Damage the compressed data of the first member, keeping the zip directory intact."""
    data = bytearray(content)
    start = 30 + struct.unpack("<H", data[26:28])[0] + struct.unpack("<H", data[28:30])[0]
    for i in range(start, start + 12):
        data[i] ^= 0xFF
    return bytes(data)


def truncated(stem: str, records) -> bytes:
    """An archive whose .shp is cut short (its header promises more bytes)."""
    shp, shx = shapefile(records)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(f"{stem}.shp", shp[:-20])
        z.writestr(f"{stem}.shx", shx)
        z.writestr(f"{stem}.prj", WGS84_PRJ)
    return buf.getvalue()


def square(x0, y0, s, clockwise=True):
    pts = [(x0, y0), (x0, y0 + s), (x0 + s, y0 + s), (x0 + s, y0), (x0, y0)]
    return pts if clockwise else pts[::-1]
