"""Archive selection and decoding: zip members, shapefile layers and features.

Each archive is unzipped and decoded exactly once, in an Arrow-batched
``mapInArrow`` task, into one long table whose ``kind`` column says whether a
row describes the archive's layer, one zip member or one feature.  The table is
stored, so every check reads the columns it needs of the decoded rows instead
of decoding again.
"""

from __future__ import annotations

from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.functions.attributes import layer_attributes
from boundqa.functions.shapefile import ROLES, Records, polygons, read_layer
from boundqa.session import ship_package, stored

GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"

DECODED_SCHEMA = (
    "release string, rel_path string, kind string, bytes bigint, zip_error string, "
    "shp_member string, prj_present boolean, prj string, n_features int, read_error string, "
    "member_idx int, member string, member_size bigint, member_error string, "
    "feature_idx int, geom_type string, n_vertices int, "
    f"geometry {GEOMETRY_TYPE}, "
    "ring_roles array<struct<ring_no:int, role:string, shell_no:int>>"
)

_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_ROLE = pa.struct([("ring_no", pa.int32()), ("role", pa.string()), ("shell_no", pa.int32())])


def geometry_array(geoms: list) -> pa.Array:
    """Nested list array from per-row lists of polygons of (n, 2) rings (None for null)."""
    poly_offsets, ring_offsets, vert_offsets = [0], [0], [0]
    coords, mask = [], []
    for g in geoms:
        mask.append(g is None)
        if g is not None:
            for poly in g:
                for ring in poly:
                    coords.append(ring)
                    vert_offsets.append(vert_offsets[-1] + len(ring))
                ring_offsets.append(ring_offsets[-1] + len(poly))
            poly_offsets.append(poly_offsets[-1] + len(g))
        else:
            poly_offsets.append(poly_offsets[-1])
    xy = np.concatenate(coords) if coords else np.zeros((0, 2))
    points = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], fields=list(_POINT))
    rings = pa.ListArray.from_arrays(pa.array(vert_offsets, pa.int32()), points)
    polys = pa.ListArray.from_arrays(pa.array(ring_offsets, pa.int32()), rings)
    return pa.ListArray.from_arrays(pa.array(poly_offsets, pa.int32()), polys, mask=pa.array(mask))


def nested(values: pa.Array, *sizes: np.ndarray) -> pa.Array:
    """Lists of lists of ``values``, from the sizes of the innermost lists to those of the outermost."""
    for size in sizes:
        values = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), values)
    return values


def feature_columns(records: list[Records]) -> dict[str, pa.Array]:
    """geom_type, n_vertices, geometry and ring_roles of some records, all null for null shapes."""
    p = polygons(records)
    null, n_rings = (np.concatenate([getattr(r, name) for r in records]) for name in ("null", "n_rings"))
    points = pa.StructArray.from_arrays([pa.array(p.xy[:, i]) for i in (0, 1)], fields=list(_POINT))
    ring_no = np.arange(len(p.role)) - np.repeat(np.cumsum(n_rings) - n_rings, n_rings)
    roles = pa.StructArray.from_arrays(
        [pa.array(ring_no, pa.int32()), pa.array(ROLES).take(pa.array(p.role)), pa.array(p.shell, pa.int32())], fields=list(_ROLE))
    found = {
        "geom_type": pa.array(["Polygon", "MultiPolygon"]).take(pa.array((p.n_polygons != 1).astype(np.int64))),
        "n_vertices": pa.array(np.concatenate([r.n_vertices for r in records]), pa.int32()),
        "geometry": nested(points, p.size, p.n_rings, p.n_polygons), "ring_roles": nested(roles, n_rings),
    }
    return {name: pc.if_else(pa.array(null), pa.scalar(None, v.type), v) for name, v in found.items()} if null.any() else found


def _decode_batches(batches, depth: str):
    """Decoded rows of each archive, handed on before they hold much more than ``_POINTS_AT_ONCE`` vertices and rows."""
    layers, runs, held = [], [], 0
    for batch in batches:
        for release, path, content in zip(*(batch.column(name) for name in ("release", "rel_path", "content"))):
            key, content = (release.as_py(), path.as_py()), content.as_py() or b""
            layer = read_layer(content, depth)
            records, layer.records = layer.records, None
            layers.append((key, len(content), layer))
            held += 1 + len(layer.members)
            for first, some in records.pieces(_POINTS_AT_ONCE) if records else ():
                runs.append((key, first, some))
                held += len(some) + int(some.n_vertices.sum())
                if held >= _POINTS_AT_ONCE:
                    yield from _decoded_rows(layers, runs)
                    layers, runs, held = [], [], 0
    yield from _decoded_rows(layers, runs)


def _decoded_rows(layers: list, runs: list):
    """Rows of archives, given as (key, bytes, layer), of their members and of runs of features, given as (key, first, records)."""
    if layers:
        names = ("zip_error", "shp_member", "prj_present", "prj", "n_features", "read_error")
        yield _record_batch("archive", [key for key, *_ in layers], bytes=[size for _, size, _ in layers],
                            **{name: [getattr(layer, name) for *_, layer in layers] for name in names})
    members = [(key, j, m) for key, _, layer in layers for j, m in enumerate(layer.members)]
    if members:
        yield _record_batch("member", [key for key, *_ in members], member_idx=[j for _, j, _ in members],
                            **{name: [getattr(m, field) for *_, m in members] for name, field in (
                                ("member", "name"), ("member_size", "size"), ("member_error", "error"))})
    if runs:
        sizes = [len(some) for *_, some in runs]
        idx = np.arange(sum(sizes)) + np.repeat([first for _, first, _ in runs] - np.cumsum(sizes) + sizes, sizes)
        yield _record_batch("feature", [key for key, *_ in runs], sizes, feature_idx=idx, **feature_columns([some for *_, some in runs]))


def _record_batch(kind: str, keys: list[tuple], sizes: list[int] | None = None, **columns) -> pa.RecordBatch:
    """Rows of one kind; with ``sizes``, each key stands for so many of them."""
    owner = pa.array(np.repeat(np.arange(len(keys)), 1 if sizes is None else sizes))
    columns |= {name: pa.array(v, pa.string()).take(owner) for name, v in zip(("release", "rel_path"), zip(*keys))}
    columns["kind"] = pa.repeat(kind, len(owner))
    arrays = [pa.nulls(len(owner), kind) if name not in columns else columns[name] if isinstance(columns[name], pa.Array)
              else pa.array(columns[name], kind) for name, kind in _ARROW_TYPES.items()]
    return pa.RecordBatch.from_arrays(arrays, names=list(_ARROW_TYPES))


_POINTS_AT_ONCE = 1 << 17
_ARROW_TYPES = {
    "release": pa.string(), "rel_path": pa.string(), "kind": pa.string(), "bytes": pa.int64(),
    "zip_error": pa.string(), "shp_member": pa.string(), "prj_present": pa.bool_(), "prj": pa.string(),
    "n_features": pa.int32(), "read_error": pa.string(), "member_idx": pa.int32(), "member": pa.string(),
    "member_size": pa.int64(), "member_error": pa.string(), "feature_idx": pa.int32(),
    "geom_type": pa.string(), "n_vertices": pa.int32(),
    "geometry": pa.list_(pa.list_(pa.list_(_POINT))), "ring_roles": pa.list_(_ROLE),
}


def decode_archives(archives: DataFrame, depth: str = "features") -> DataFrame:
    """Decode every archive row once, as far as ``depth`` says (see ``read_layer``), and store the long result table.

    Each row gets a ``fid`` of its own.

    Archives are decoded where they are read.  Only a table of fewer files than
    there are cores is spread over tasks first; a single very large archive is
    still one task, as its zip stream is read whole.
    """
    spark = archives.sparkSession
    ship_package(spark)
    cores = spark.sparkContext.defaultParallelism
    if depth == "features" and len(archives.inputFiles()) < cores:
        # With a number given, small archives aren't put back into a few tasks, as decoding takes far longer than reading.
        archives = archives.repartition(4 * cores, "release", "rel_path")
    rows = archives.mapInArrow(partial(_decode_batches, depth=depth), DECODED_SCHEMA)
    return stored(rows.withColumn("fid", F.monotonically_increasing_id()), "decoded")


def named_archives(archives: DataFrame, paths: DataFrame) -> DataFrame:
    """Archives whose (release, rel_path) some manifest row names; the rest are never read."""
    keys = paths.select("release", "rel_path").where(F.col("rel_path").isNotNull()).distinct()
    return archives.join(keys, ["release", "rel_path"], "left_semi")


def layers(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("kind") == "archive").select(
        "release", "rel_path", "bytes", "zip_error", "shp_member", "prj_present", "prj",
        "n_features", "read_error")


def members(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("kind") == "member").select(
        "release", "rel_path", "member_idx", "member", F.col("member_size").alias("size"),
        F.col("member_error").alias("error"))


def features(decoded: DataFrame) -> DataFrame:
    """One row per shapefile record of readable layers (read_error null or no_prj)."""
    return decoded.filter(F.col("kind") == "feature").select(
        "release", "rel_path", "feature_idx", "geom_type", "n_vertices", "geometry", "ring_roles", "fid")


def attributes(archives: DataFrame, layers: DataFrame) -> DataFrame:
    """(release, rel_path, feature_idx, unit_name, unit_id) from the attribute tables of the given layers.

    ``layers`` is (release, rel_path, shp_member).  Only these archives are opened,
    and only their attribute table is unpacked.  Record n belongs to feature n.
    """
    ship_package(archives.sparkSession)

    def read(contents: pa.Array, members: pa.Array) -> pa.Array:
        found = []
        for content, member in zip(contents, members):
            names, ids = layer_attributes(content.as_py() or b"", member.as_py(), ["shapeName", "shapeID"])
            found.append([{"unit_name": a, "unit_id": b} for a, b in zip_longest(names, ids)])
        return pa.array(found, pa.list_(pa.struct([("unit_name", pa.string()), ("unit_id", pa.string())])))

    wanted = layers.where("shp_member is not null").select("release", "rel_path", "shp_member")
    records = F.arrow_udf(read, "array<struct<unit_name:string,unit_id:string>>")("content", "shp_member")
    return archives.join(wanted, ["release", "rel_path"]).select(
        "release", "rel_path", F.posexplode(records).alias("feature_idx", "record")).select(
        "release", "rel_path", "feature_idx", "record.unit_name", "record.unit_id")
