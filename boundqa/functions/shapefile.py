"""Reading zip archives and ESRI shapefiles in memory, one archive at a time.

These helpers run inside Spark tasks (see ``boundqa.sources.archives``); they
follow the published ESRI Shapefile Technical Description for the main file
(``.shp``) and its index (``.shx``).  Only polygon records are decoded; Z, M and
attribute values are ignored because no check reads them.
"""

from __future__ import annotations

import io
import struct
import zipfile
from dataclasses import dataclass, field

import numpy as np

from boundqa.functions.contacts import each
from boundqa.functions.predicates import orient, point_in_ring, signed_area

FILE_CODE = 9994
POLYGON_TYPES = (5, 15, 25)  # Polygon, PolygonZ, PolygonM
NULL_SHAPE = 0


@dataclass
class Member:
    name: str | None
    size: int | None
    error: str | None


@dataclass
class Records:
    """Polygon records of a layer, whose vertices are still in the bytes of its main file."""

    shp: bytes
    null: np.ndarray  # whether each record is a null shape
    start: np.ndarray  # the byte at which its vertices begin
    n_vertices: np.ndarray
    n_rings: np.ndarray
    size: np.ndarray  # vertices of each ring, one record after the other

    def __len__(self) -> int:
        return len(self.null)

    def pieces(self, most: int):
        """(number of the first record, records) of runs of records with about ``most`` vertices and records."""
        piece = np.cumsum(self.n_vertices + 1) // most
        if not len(piece) or piece[-1] == piece[0]:
            yield 0, self
            return
        ends = np.concatenate([[0], np.cumsum(self.n_rings)])
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(self)]
        for a, b in zip(starts, starts[1:]):
            yield a, Records(self.shp, self.null[a:b], self.start[a:b], self.n_vertices[a:b], self.n_rings[a:b], self.size[ends[a]:ends[b]])


@dataclass
class Polygons:
    """Polygons of many records; rings are those of one polygon after the other, each shell before its holes."""

    n_polygons: np.ndarray  # of each record
    n_rings: np.ndarray  # of each polygon
    size: np.ndarray  # vertices of each ring
    xy: np.ndarray
    role: np.ndarray  # SHELL, HOLE or PROMOTED for each ring in the order of the records
    shell: np.ndarray  # the number of its shell in the record


#: The role of a ring is its place in this list.
ROLES = ["shell", "hole", "promoted"]
SHELL, HOLE, PROMOTED = range(3)


@dataclass
class Layer:
    zip_error: str | None = None
    shp_member: str | None = None
    prj_present: bool | None = None
    prj: str | None = None
    n_features: int | None = None
    read_error: str | None = None
    members: list = field(default_factory=list)
    records: Records | None = None


class Malformed(Exception):
    """The .shp or .shx cannot be read as a polygon shapefile."""


def read_zip(content: bytes) -> tuple[str | None, list[Member], dict[str, bytes]]:
    """Open an archive: (zip_error, members in directory order, data of readable members)."""
    if not content:
        return "not_zip", [Member(None, None, "not_zip")], {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        infos = archive.infolist()
    except Exception:  # damaged bytes can raise almost anything; none of it may stop the job
        return "not_zip", [Member(None, None, "not_zip")], {}
    members, data, error = [], {}, None
    for info in infos:
        try:
            payload = archive.read(info)
            members.append(Member(info.filename, len(payload), None))
            data[info.filename] = payload
        except Exception:
            members.append(Member(info.filename, None, "corrupt"))
            error = "corrupt"
    return error, members, data


def _top_level(names) -> list[str]:
    return [n for n in names if "/" not in n]


def _read_index(shx: bytes) -> np.ndarray:
    if len(shx) < 100 or (len(shx) - 100) % 8:
        raise Malformed("index size")
    code, = struct.unpack(">i", shx[0:4])
    declared, = struct.unpack(">i", shx[24:28])
    if code != FILE_CODE or declared * 2 != len(shx):
        raise Malformed("index header")
    return np.frombuffer(shx, dtype=">i4", offset=100).reshape(-1, 2).astype(np.int64) * 2


def _integers(data: np.ndarray, at: np.ndarray, kind: str) -> np.ndarray:
    """The four-byte integers that begin at the given bytes."""
    return data[at[:, None] + np.arange(4)].view(kind)[:, 0].astype(np.int64)


def _read_records(shp: bytes, index: np.ndarray) -> Records:
    if len(shp) < 100:
        raise Malformed("main size")
    code, = struct.unpack(">i", shp[0:4])
    declared, = struct.unpack(">i", shp[24:28])
    shape_type, = struct.unpack("<i", shp[32:36])
    if code != FILE_CODE or declared * 2 != len(shp):
        raise Malformed("main header")
    if shape_type not in POLYGON_TYPES and shape_type != NULL_SHAPE:
        raise Malformed("not a polygon layer")
    data = np.frombuffer(shp, dtype=np.uint8)
    offset, length = index[:, 0], index[:, 1]
    if ((offset < 100) | (offset + 8 + length > len(shp)) | (length < 4)).any():
        raise Malformed("record out of range")
    if (_integers(data, offset + 4, ">i4") * 2 != length).any():
        raise Malformed("record length")
    kind = _integers(data, offset + 8, "<i4")
    null = kind == NULL_SHAPE
    solid = np.flatnonzero(~null)
    known = (kind == POLYGON_TYPES[0]) | (kind == POLYGON_TYPES[1]) | (kind == POLYGON_TYPES[2])
    if (~null & ~(known & (length >= 44))).any():
        raise Malformed("record type")
    n_rings, n_points = np.zeros((2, len(index)), dtype=np.int64)
    n_rings[solid], n_points[solid] = (_integers(data, offset[solid] + at, "<i4") for at in (44, 48))
    if ((n_rings < 0) | (n_points < 0) | (44 + 4 * n_rings + 16 * n_points > length))[solid].any():
        raise Malformed("record body")
    record = np.repeat(np.arange(len(index)), n_rings)
    last = np.cumsum(n_rings)
    ring_no = np.arange(len(record)) - (last - n_rings)[record]
    first = _integers(data, offset[record] + 52 + 4 * ring_no, "<i4")
    end = np.append(first[1:], 0)
    end[last[n_rings > 0] - 1] = n_points[n_rings > 0]
    if first[ring_no == 0].any() or (end < first).any():
        raise Malformed("part index")
    return Records(shp, null, offset + 52 + 4 * n_rings, np.where(n_rings > 0, n_points, 0), n_rings, end - first)


def _anticlockwise(xy: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether each ring's ``signed_area`` is positive."""
    first = np.cumsum(size) - size
    found = np.zeros(len(size), dtype=bool)
    drawn = np.flatnonzero(size >= 3)
    if not len(drawn):
        return found
    x, y = xy[:, 0], xy[:, 1]
    after = np.arange(1, len(xy) + 1)
    after[(first + size - 1)[drawn]] = first[drawn]
    after[-1] = min(after[-1], len(xy) - 1)
    with np.errstate(invalid="ignore", over="ignore"):
        one, other = x * y[after], x[after] * y
        # Empty rings don't part the vertices of others, and those of one or two vertices aren't looked at.
        filled = np.flatnonzero(size > 0)
        total, most = np.zeros((2, len(size)))
        total[filled] = np.add.reduceat(one - other, first[filled])
        most[filled] = np.add.reduceat(np.abs(one) + np.abs(other), first[filled])
        found[drawn] = total[drawn] > 0
        # The order of a sum can change its sign only within its rounding error.
        unsure = drawn[~(np.abs(total[drawn]) > 1e-15 * (size[drawn] + 2) * most[drawn])]
    for ring in unsure:
        found[ring] = signed_area(xy[first[ring]:first[ring] + size[ring]]) > 0
    return found


def _holes(record: np.ndarray, turned: np.ndarray, size: np.ndarray, xy: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(holes, their shells, records left to ``assign_holes``), from each ring's record and whether it is anticlockwise.

    A ring's first vertex tells which shells are around it, unless it lies on one;
    and where several are, their areas have to be compared.
    """
    n = record.max(initial=-1) + 1
    first = np.cumsum(size) - size
    rings = np.bincount(record, minlength=n)
    inner = np.bincount(record[turned], minlength=n)
    unsure = np.zeros(n, dtype=bool)
    mixed = ((inner > 0) & (inner < rings))[record]
    some = np.flatnonzero(mixed & (size > 0))
    box = np.full((4, len(size)), np.nan)
    for ring in some.tolist():
        points = xy[first[ring]:first[ring] + size[ring]]
        box[:2, ring], box[2:, ring] = points.min(axis=0), points.max(axis=0)
    unsure[record[some[~np.isfinite(box[:, some]).all(axis=0)]]] = True
    holes, shells = np.flatnonzero(mixed & turned & ~unsure[record]), np.flatnonzero(mixed & ~turned & (size > 1))
    count = np.bincount(record[shells], minlength=n)
    found = [np.empty((2, 0), dtype=np.int64)]
    for h, s in each((np.cumsum(count) - count)[record[holes]], count[record[holes]]):
        h, s = holes[h], shells[s]
        x, y = xy[first[h]].T
        near = (box[0, s] <= x) & (x <= box[2, s]) & (box[1, s] <= y) & (y <= box[3, s])
        h, s, x, y = h[near], s[near], x[near], y[near]
        crossed = np.zeros(len(h), dtype=np.int64)
        for pair, a in each(first[s], size[s] - 1):
            level = y[pair]
            passing = (np.minimum(xy[a, 1], xy[a + 1, 1]) <= level) & (level <= np.maximum(xy[a, 1], xy[a + 1, 1]))
            pair, a = pair[passing], a[passing]
            (ax, ay), (bx, by), px, py = xy[a].T, xy[a + 1].T, x[pair], y[pair]
            turn = orient(ax, ay, bx, by, px, py)
            unsure[record[h[pair[(turn == 0) & (np.minimum(ax, bx) <= px) & (px <= np.maximum(ax, bx))]]]] = True
            right = ((ay <= py) & (by > py) & (turn > 0)) | ((by <= py) & (ay > py) & (turn < 0))
            crossed += np.bincount(pair[right], minlength=len(h))
        found.append(np.stack([h, s])[:, crossed % 2 == 1])
    hole, shell = np.concatenate(found, axis=1)
    unsure[record[np.flatnonzero(np.bincount(hole) > 1)]] = True
    sure = ~unsure[record[hole]]
    return hole[sure], shell[sure], np.flatnonzero(unsure)


def polygons(records: list[Records]) -> Polygons:
    """The rings of some records grouped into polygons, see ``assign_holes``."""
    n_rings, size = (np.concatenate([getattr(r, name) for r in records]) for name in ("n_rings", "size"))
    xy = np.frombuffer(b"".join([r.shp[a:b] for r in records for a, b in zip(
        r.start.tolist(), (r.start + 16 * r.n_vertices).tolist())]), dtype="<f8").reshape(-1, 2)
    record = np.repeat(np.arange(len(n_rings)), n_rings)
    first = np.cumsum(n_rings) - n_rings
    turned = _anticlockwise(xy, size)
    role, shell = np.where(turned, PROMOTED, SHELL), np.arange(len(record)) - first[record]
    at = np.concatenate([[0], np.cumsum(size)])
    hole, owner, unsure = _holes(record, turned, size, xy)
    role[hole], shell[hole] = HOLE, owner - first[record[hole]]
    for i in unsure.tolist():
        a, b = first[i], first[i] + n_rings[i]
        roles = assign_holes([xy[at[r]:at[r + 1]] for r in range(a, b)])
        role[a:b], shell[a:b] = [kind for kind, _ in roles], [s for _, s in roles]
    order = np.lexsort((role == HOLE, shell + first[record]))
    opens = (role != HOLE)[order]
    if (order[1:] < order[:-1]).any():
        sizes = size[order]
        xy = xy[np.arange(len(xy)) + np.repeat(at[order] - np.cumsum(sizes) + sizes, sizes)]
        size = sizes
    starts = np.flatnonzero(opens)
    return Polygons(np.bincount(record[starts], minlength=len(n_rings)), np.diff(np.append(starts, len(record))), size, xy, role, shell)


def assign_holes(rings: list) -> list[tuple[int, int]]:
    """Group the rings of one record into polygons by direction and containment.

    Clockwise rings (negative shoelace area) and zero-area rings are shells.  An
    anticlockwise ring is a hole of the smallest-area shell whose interior holds
    its first vertex not on that shell; with no such shell it is promoted to a
    shell of its own.  Returns (role, number of its shell) for each ring.
    """
    areas = [signed_area(r) for r in rings]
    shells = [i for i, a in enumerate(areas) if not a > 0]
    by_size = sorted(shells, key=lambda i: (abs(areas[i]), i))
    boxes = {i: (rings[i][:, 0].min(), rings[i][:, 1].min(), rings[i][:, 0].max(), rings[i][:, 1].max())
             for i in shells if len(rings[i])}
    owner = {}
    for h, a in enumerate(areas):
        if not a > 0:
            continue
        for s in by_size:
            if s not in boxes or len(rings[s]) < 2:
                continue
            x0, y0, x1, y1 = boxes[s]
            hx, hy = rings[h][:, 0], rings[h][:, 1]
            if hx.max() < x0 or hx.min() > x1 or hy.max() < y0 or hy.min() > y1:
                continue
            where = 0
            for px, py in rings[h]:
                where = point_in_ring(px, py, rings[s])
                if where != 0:
                    break
            if where == 1:
                owner[h] = s
                break
    return [(HOLE, owner[i]) if i in owner else (PROMOTED if a > 0 else SHELL, i) for i, a in enumerate(areas)]


def read_layer(content: bytes, depth: str = "features") -> Layer:
    """Decode one archive into its members, layer description and records.

    ``depth`` says how far to go: "members" unpacks the zip only, so n_features
    and the layer's own read errors stay null; "layer" also counts the shapefile's
    records, but doesn't return them.
    """
    layer = Layer(prj_present=False)
    layer.zip_error, layer.members, data = read_zip(content)
    if layer.zip_error == "not_zip":
        layer.read_error = "not_zip"
        return layer
    names = [m.name for m in layer.members]
    top = _top_level(names)
    shp_names = sorted(n for n in top if n.lower().endswith(".shp"))
    if shp_names:
        layer.shp_member = shp_names[0]
        stem = layer.shp_member[:-4]
        prj_names = [n for n in top if n[:-4] == stem and n[-4:].lower() == ".prj"]
        shx_names = [n for n in top if n[:-4] == stem and n[-4:].lower() == ".shx"]
        layer.prj_present = bool(prj_names)
        if prj_names and prj_names[0] in data:
            layer.prj = data[prj_names[0]].decode("utf-8", errors="replace")
    else:
        shx_names = []
    if layer.zip_error == "corrupt":
        layer.read_error = "corrupt"
        return layer
    if depth == "members":
        return layer
    if not shp_names:
        layer.read_error = "no_layer"
        return layer
    try:
        if not shx_names:
            raise Malformed("no index")
        records = _read_records(data[layer.shp_member], _read_index(data[shx_names[0]]))
    except (Malformed, struct.error, ValueError) as exc:
        del exc
        layer.read_error = "no_layer"
        return layer
    layer.n_features = len(records)
    if depth == "features":
        layer.records = records
    if not layer.prj_present:
        layer.read_error = "no_prj"
    elif layer.n_features == 0:
        layer.read_error = "no_features"
    return layer
