"""Archive jobs: selection, zip members, layers, features, envelopes and bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundqa.functions import geometry as G
from boundqa.functions.crs import is_wgs84
from boundqa.operators import manifest_rules as MR
from boundqa.plans.common import LOADED_MANIFEST_SQL, loaded_manifest
from boundqa.sources import archives as A
from boundqa.sources.tables import read_table

_ARCHIVE = ["release", "rel_path"]


def decoded(spark: SparkSession, root: str, only_named: bool = False, depth: str = "features") -> DataFrame:
    """All archives (or only those the manifest names), decoded once as far as needed and materialised."""
    archives = read_table(spark, root, "archives")
    if only_named:
        archives = A.named_archives(archives, MR.with_expected_path(loaded_manifest(spark, root)))
    return A.decode_archives(archives, depth)


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Zip members of every archive; unreadable archives and members become rows."""
    return archive_members_of(A.members(decoded(spark, root, depth="members")))


def archive_members_of(members: DataFrame) -> DataFrame:
    return members.select(*_ARCHIVE, "member", "size", "error")


def zip_code(zip_error) -> F.Column:
    return F.when(zip_error == "not_zip", F.lit("ZIP_INVALID")).when(zip_error == "corrupt", F.lit("ZIP_CORRUPT"))


def zip_check_of(layers: DataFrame) -> DataFrame:
    return layers.select(*_ARCHIVE, zip_code(F.col("zip_error")).alias("code"))


def zip_check(spark: SparkSession, root: str) -> DataFrame:
    return zip_check_of(A.layers(decoded(spark, root, depth="members")))


def layer_flags(layers: DataFrame) -> DataFrame:
    """Layer rows with ``is_wgs84`` (null without a .prj member)."""
    return layers.withColumn("is_wgs84", F.when(F.col("prj_present"), is_wgs84(F.col("prj"))))


def layer_scan_of(layers: DataFrame) -> DataFrame:
    return layer_flags(layers).select(
        *_ARCHIVE, "shp_member", "prj_present", "is_wgs84", "n_features", "read_error")


def layer_scan(spark: SparkSession, root: str) -> DataFrame:
    return layer_scan_of(A.layers(decoded(spark, root, depth="layer")))


def crs_check(spark: SparkSession, root: str) -> DataFrame:
    return crs_check_of(A.layers(decoded(spark, root, depth="members")))


def crs_check_of(layers: DataFrame) -> DataFrame:
    prj = F.when(F.col("shp_member").isNotNull(), F.col("prj"))
    return layers.select(*_ARCHIVE, prj.alias("prj"), is_wgs84(prj).alias("is_wgs84"))


def feature_scan_of(features: DataFrame) -> DataFrame:
    return features.select(*_ARCHIVE, "feature_idx", "geom_type", "n_vertices", "geometry")


def feature_scan(spark: SparkSession, root: str) -> DataFrame:
    return feature_scan_of(A.features(decoded(spark, root)))


def hole_assignment(spark: SparkSession, root: str) -> DataFrame:
    f = A.features(decoded(spark, root)).filter(F.col("geometry").isNotNull())
    return f.select(*_ARCHIVE, "feature_idx", F.explode("ring_roles").alias("r")).select(
        *_ARCHIVE, "feature_idx", "r.ring_no", "r.role", "r.shell_no")


def envelopes_of(features: DataFrame) -> DataFrame:
    return features.select(*_ARCHIVE, "feature_idx", *G.envelope(F.col("geometry")))


def feature_envelope(spark: SparkSession, root: str) -> DataFrame:
    return envelopes_of(A.features(decoded(spark, root)))


def first_envelopes_of(features: DataFrame) -> DataFrame:
    """Envelope of feature 0 of each layer, the one the bounds rule reads."""
    return envelopes_of(features.filter(F.col("feature_idx") == 0)).drop("feature_idx")


def first_feature_envelope(spark: SparkSession, root: str) -> DataFrame:
    return first_envelopes_of(A.features(decoded(spark, root)))


def bounds_of(envelopes: DataFrame) -> DataFrame:
    flag = G.out_of_bounds(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"))
    return envelopes.withColumn("out_of_bounds", flag)


def bounds_check(spark: SparkSession, root: str) -> DataFrame:
    return bounds_of(first_feature_envelope(spark, root))


def all_envelopes_of(features: DataFrame) -> DataFrame:
    """Envelope over all features of each layer; any NaN makes that bound NaN."""
    env = envelopes_of(features)

    def pick(agg, c):
        return F.when(F.bool_or(F.isnan(c)), F.lit(float("nan"))).otherwise(agg(c)).alias(c)

    return env.groupBy(*_ARCHIVE).agg(
        pick(F.min, "xmin"), pick(F.min, "ymin"), pick(F.max, "xmax"), pick(F.max, "ymax"))


def bounds_check_all(spark: SparkSession, root: str) -> DataFrame:
    return bounds_of(all_envelopes_of(A.features(decoded(spark, root))))


def rings_of(features: DataFrame) -> DataFrame:
    """One row per ring of each non-null geometry, with its position."""
    return (
        features.filter(F.col("geometry").isNotNull())
        .select(*_ARCHIVE, "feature_idx", F.posexplode("geometry").alias("part_idx", "polygon"))
        .select(*_ARCHIVE, "feature_idx", "part_idx", F.posexplode("polygon").alias("ring_idx", "ring"))
    )


def ring_structure_of(features: DataFrame) -> DataFrame:
    ring = F.col("ring")
    return rings_of(features).select(
        *_ARCHIVE, "feature_idx", "part_idx", "ring_idx",
        F.size(ring).alias("n_points"),
        G.ring_is_finite(ring).alias("finite"),
        G.ring_is_closed(ring).alias("closed"),
        (G.distinct_run_count(ring) >= 4).alias("enough_points"),
    )


def ring_structure_check(spark: SparkSession, root: str) -> DataFrame:
    return ring_structure_of(A.features(decoded(spark, root)))


def archive_geometry_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per readable archive: features, null shapes, polygons, rings, vertices, largest ring, bytes."""
    d = decoded(spark, root)
    layers = A.layers(d).filter(F.col("read_error").isNull() | (F.col("read_error") == "no_prj"))
    f = A.features(d)
    ring_sizes = F.transform(F.flatten(F.col("geometry")), lambda r: F.size(r))
    per = f.groupBy(*_ARCHIVE).agg(
        F.count(F.lit(1)).cast("int").alias("features"),
        F.count(F.when(F.col("geometry").isNull(), 1)).cast("int").alias("null_shapes"),
        F.sum(F.size("geometry")).alias("polygons"),
        F.sum(F.size(F.flatten("geometry"))).alias("rings"),
        F.sum("n_vertices").alias("vertices"),
        F.max(F.array_max(ring_sizes)).alias("max_ring"),
    )
    return layers.join(per, _ARCHIVE, "left").select(
        *_ARCHIVE,
        F.coalesce("features", F.lit(0)).cast("int").alias("features"),
        F.coalesce("null_shapes", F.lit(0)).cast("int").alias("null_shapes"),
        F.coalesce("polygons", F.lit(0)).cast("bigint").alias("polygons"),
        F.coalesce("rings", F.lit(0)).cast("bigint").alias("rings"),
        F.coalesce("vertices", F.lit(0)).cast("bigint").alias("vertices"),
        F.coalesce("max_ring", F.lit(0)).cast("int").alias("max_ring"),
        F.col("bytes").cast("bigint").alias("bytes"),
    )


def approx_vertex_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate vertex-count quantiles per level folder, to size geometry work."""
    f = A.features(decoded(spark, root)).filter(F.col("geometry").isNotNull())
    q = F.percentile_approx("n_vertices", [0.5, 0.9, 0.99], 10000)
    return (
        f.withColumn("level", F.substring_index("rel_path", "/", 1))
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("features"), q.alias("q"), F.max("n_vertices").alias("max_vertices"))
        .select("level", "features", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"), "max_vertices")
    )


def archive_select(spark: SparkSession, root: str) -> DataFrame:
    """Archives some loaded manifest row names, with how many rows point to each."""
    paths = MR.with_expected_path(loaded_manifest(spark, root)).filter(F.col("rel_path").isNotNull())
    counts = paths.groupBy("release", "rel_path").agg(F.count(F.lit(1)).alias("manifest_rows"))
    archives = read_table(spark, root, "archives").select(*_ARCHIVE, F.length("content").cast("bigint").alias("size"))
    return archives.join(counts, _ARCHIVE, "inner")


def orphan_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives on disk that no loaded manifest row points to."""
    paths = MR.with_expected_path(loaded_manifest(spark, root)).filter(F.col("rel_path").isNotNull())
    archives = read_table(spark, root, "archives").select(*_ARCHIVE, F.length("content").cast("bigint").alias("size"))
    return archives.join(paths.select(*_ARCHIVE), _ARCHIVE, "left_anti")


def duplicate_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives whose bytes equal another archive's, with the group's first copy.

    Archives are grouped by SHA-256 digest and byte length, so only the 40-byte
    key is shuffled, never the archive bytes; a partial aggregate combines a
    group holding many copies map-side.
    """
    a = read_table(spark, root, "archives").filter(F.length("content") > 0).select(
        *_ARCHIVE, F.sha2("content", 256).alias("digest"), F.length("content").alias("n"))
    groups = a.groupBy("digest", "n").agg(
        F.min(F.struct("release", "rel_path")).alias("first"), F.count(F.lit(1)).alias("copies"))
    groups = groups.filter(F.col("copies") >= 2).select(
        "digest", "n", F.col("first.release").alias("first_release"),
        F.col("first.rel_path").alias("first_path"), "copies")
    return a.join(groups, ["digest", "n"], "inner").select(
        *_ARCHIVE, "first_release", "first_path", "copies")


def release_diff(spark: SparkSession, root: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """Files added, removed, changed or kept between two releases.

    With one name, the release next to it in name order is the other side.
    Without names, the two lowest release names that have files are compared.
    Only the two releases are read, and archives are compared by their digests.
    """
    files = read_table(spark, root, "release_files").filter(~F.col("is_dir"))
    if old is None and new is None:
        old = files.agg(F.min("release")).first()[0]
        new = files.filter(F.col("release") > F.lit(old)).agg(F.min("release")).first()[0] or old
    elif old is None:
        old = files.filter(F.col("release") < new).agg(F.max("release")).first()[0]
    elif new is None:
        new = files.filter(F.col("release") > old).agg(F.min("release")).first()[0]
    old, new = (F.lit(name).cast("string") for name in (old, new))
    pair = (F.col("release") == old) | (F.col("release") == new)
    listing = files.filter(pair).groupBy("release", "rel_path").agg(F.max("size").alias("size"))
    contents = read_table(spark, root, "archives").filter(pair).select(*_ARCHIVE, F.sha2("content", 256).alias("content"))
    side = listing.join(contents, _ARCHIVE, "left")

    def one(name, tag):
        return side.filter(F.col("release") == name).select(
            "rel_path", F.col("size").alias(f"{tag}_size"), F.col("content").alias(f"{tag}_content"),
            F.lit(True).alias(f"in_{tag}"))

    j = one(old, "old").join(one(new, "new"), "rel_path", "full")
    both_archives = F.col("old_content").isNotNull() & F.col("new_content").isNotNull()
    changed = F.when(both_archives, F.col("old_content") != F.col("new_content")).otherwise(
        F.coalesce(F.col("old_size") != F.col("new_size"), F.lit(True)))
    change = (F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
              .when(changed, "changed").otherwise("same"))
    return j.select("rel_path", change.alias("change"), "old_size", "new_size")


def misplaced_archives(spark: SparkSession, root: str) -> DataFrame:
    """For rows whose archive is missing, files of the same name elsewhere in the release."""
    from boundqa.plans.common import listing as listing_of
    missing = MR.exists_flags(loaded_manifest(spark, root), listing_of(spark, root))
    missing = missing.filter(F.col("fail_file_missing") & F.col("file_name").isNotNull())
    files = read_table(spark, root, "release_files").filter(~F.col("is_dir")).select(
        "release", F.col("rel_path").alias("found_path")).distinct()
    files = files.withColumn("base", F.substring_index("found_path", "/", -1))
    missing = missing.withColumn("name_base", F.substring_index("file_name", "/", -1))
    j = missing.join(files, (missing.release == files.release) & (missing.name_base == files.base), "inner")
    exact = (F.col("found_path") == F.col("file_name")) | F.col("found_path").endswith(
        F.concat(F.lit("/"), F.col("file_name")))
    return j.filter(exact).select(missing.release, "row_id", F.col("rel_path").alias("expected_path"),
                                  "found_path")


ARCHIVE_SELECT_SQL = f"""WITH {LOADED_MANIFEST_SQL},
p AS (SELECT release, replace(boundary_level, ' ', '') || '/' || file_name AS rel_path FROM loaded)
SELECT a.release, a.rel_path, octet_length(a.content) AS size, count(*) AS manifest_rows
FROM archives a JOIN p ON p.release = a.release AND p.rel_path = a.rel_path
GROUP BY a.release, a.rel_path, octet_length(a.content)"""

ORPHAN_ARCHIVES_SQL = f"""WITH {LOADED_MANIFEST_SQL},
p AS (SELECT release, replace(boundary_level, ' ', '') || '/' || file_name AS rel_path FROM loaded)
SELECT a.release, a.rel_path, octet_length(a.content) AS size FROM archives a
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.release = a.release AND p.rel_path = a.rel_path)"""

DUPLICATE_ARCHIVES_SQL = """WITH a AS (SELECT release, rel_path, content FROM archives WHERE octet_length(content) > 0),
g AS (SELECT content, arg_min(release, (release, rel_path)) AS first_release,
             arg_min(rel_path, (release, rel_path)) AS first_path, count(*) AS copies
      FROM a GROUP BY content HAVING count(*) >= 2)
SELECT a.release, a.rel_path, g.first_release, g.first_path, g.copies
FROM a JOIN g ON a.content = g.content"""

MISPLACED_ARCHIVES_SQL = f"""WITH {LOADED_MANIFEST_SQL},
p AS (SELECT release, row_id, file_name, replace(boundary_level, ' ', '') || '/' || file_name AS rel_path
      FROM loaded),
miss AS (SELECT * FROM p WHERE file_name IS NOT NULL AND (rel_path IS NULL OR NOT EXISTS (
           SELECT 1 FROM release_files f WHERE f.release = p.release AND f.rel_path = p.rel_path))),
files AS (SELECT DISTINCT release, rel_path FROM release_files WHERE NOT is_dir)
SELECT m.release, m.row_id, m.rel_path AS expected_path, f.rel_path AS found_path
FROM miss m JOIN files f ON f.release = m.release

 AND (f.rel_path = m.file_name OR ends_with(f.rel_path, '/' || m.file_name))"""

RELEASE_DIFF_SQL = """WITH names AS (SELECT DISTINCT release FROM release_files WHERE NOT is_dir ORDER BY release LIMIT 2),
pick AS (SELECT min(release) AS old, max(release) AS new FROM names),
files AS (SELECT release, rel_path, max(size) AS size FROM release_files WHERE NOT is_dir GROUP BY 1, 2),
side AS (SELECT f.release, f.rel_path, f.size, a.content FROM files f
         LEFT JOIN archives a ON a.release = f.release AND a.rel_path = f.rel_path),
o AS (SELECT s.* FROM side s, pick WHERE s.release = pick.old),
n AS (SELECT s.* FROM side s, pick WHERE s.release = pick.new)
SELECT coalesce(o.rel_path, n.rel_path) AS rel_path,
  CASE WHEN o.rel_path IS NULL THEN 'added' WHEN n.rel_path IS NULL THEN 'removed'
       WHEN (CASE WHEN o.content IS NOT NULL AND n.content IS NOT NULL THEN o.content <> n.content
                  ELSE coalesce(o.size <> n.size, true) END) THEN 'changed' ELSE 'same' END AS change,
  o.size AS old_size, n.size AS new_size
FROM o FULL JOIN n ON o.rel_path = n.rel_path"""
