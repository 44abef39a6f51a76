"""Making the check tables and the archive decoders callable from SQL.

``register_sql`` registers temporary views for the input tables and the check
results, and the table functions ``zip_members(content)`` and
``zip_features(content)`` for use with ``LATERAL``, so analysts can query
findings in SQL alone, for example::

    SELECT release, code, count(*) FROM archive_findings GROUP BY release, code
    SELECT a.release, m.* FROM archives a LEFT JOIN LATERAL zip_members(a.content) m
    SELECT a.rel_path, max(f.n_vertices) FROM archives a, LATERAL zip_features(a.content) f GROUP BY a.rel_path
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boundqa.operators import manifest_rules as MR
from boundqa.operators import verdicts as V
from boundqa.plans.archives import archive_members_of, crs_check_of, decoded, layer_scan_of, zip_check_of
from boundqa.plans.common import checked_manifest, loaded_manifest, url_statuses
from boundqa.plans.manifest import check_view
from boundqa.plans.verdicts import results_of_decoded
from boundqa.session import materialize, ship_package
from boundqa.sources import archives as A
from boundqa.sources.tables import SCHEMAS, read_table

VIEWS = ["manifest_load", "manifest_check", "manifest_findings", "manifest_summary", "release_rule_counts", "url_status",
         "archive_members", "zip_check", "layer_scan", "crs_check", "archive_verdict", "archive_check", "archive_findings"]


def zip_members_udtf():
    """A Python table function yielding (member, size, error) for each zip entry of a blob."""
    from pyspark.sql.functions import udtf

    @udtf(returnType="member string, size bigint, error string")
    class ZipMembers:
        def eval(self, content):
            from boundqa.functions.shapefile import read_zip
            _, members, _ = read_zip(bytes(content) if content is not None else b"")
            for m in members:
                yield m.name, m.size, m.error

    return ZipMembers


def zip_features_udtf():
    """A Python table function yielding (feature_idx, geom_type, n_vertices, geometry) for each shape of an archive's layer."""
    from pyspark.sql.functions import udtf

    @udtf(returnType=f"feature_idx int, geom_type string, n_vertices int, geometry {A.GEOMETRY_TYPE}")
    class ZipFeatures:
        def eval(self, content):
            from boundqa.functions.shapefile import read_layer
            records = read_layer(bytes(content) if content is not None else b"").records
            if records is None:
                return
            found = A.feature_columns([records])
            rows = zip(*(found[name].to_pylist() for name in ("geom_type", "n_vertices", "geometry")))
            for idx, (kind, n_vertices, shape) in enumerate(rows):
                yield idx, kind, n_vertices, shape and [[[(p["x"], p["y"]) for p in ring] for ring in polygon] for polygon in shape]

    return ZipFeatures


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the input tables and check results as temporary views; returns their names.

    The manifest and archive checks run here, once, and the views read their
    stored results.
    """
    for name in SCHEMAS:
        read_table(spark, root, name).createOrReplaceTempView(name)
    checked = materialize(checked_manifest(spark, root))
    d = decoded(spark, root)
    layers, (verdicts, _) = A.layers(d), results_of_decoded(d)
    checks = materialize(V.archive_check(checked, verdicts))
    views = {
        "manifest_load": loaded_manifest(spark, root), "manifest_check": check_view(checked),
        "manifest_findings": MR.manifest_findings(checked), "manifest_summary": MR.manifest_summary(checked),
        "release_rule_counts": MR.release_rule_counts(checked), "url_status": url_statuses(spark, root),
        "archive_members": archive_members_of(A.members(d)), "zip_check": zip_check_of(layers),
        "layer_scan": layer_scan_of(layers), "crs_check": crs_check_of(layers), "archive_verdict": verdicts,
        "archive_check": checks, "archive_findings": V.archive_findings(checks),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    ship_package(spark)
    spark.udtf.register("zip_members", zip_members_udtf())
    spark.udtf.register("zip_features", zip_features_udtf())
    return list(SCHEMAS) + VIEWS


MEMBERS_BY_RELEASE_SQL = """
SELECT a.release,
       count(DISTINCT a.rel_path) AS archives,
       count(m.member) AS members,
       count(DISTINCT CASE WHEN m.error IS NOT NULL THEN a.rel_path END) AS bad_archives,
       max(r.failing_rows) AS failing_manifest_rows
FROM archives a LEFT JOIN LATERAL zip_members(a.content) m
LEFT JOIN release_rule_counts r ON r.release = a.release
GROUP BY a.release
"""


def register_sql(spark: SparkSession, root: str) -> DataFrame:
    """Register everything, then answer a per-release archive health question in SQL."""
    register_views(spark, root)
    return spark.sql(MEMBERS_BY_RELEASE_SQL)


ARCHIVE_HEALTH_SQL = """
SELECT coalesce(z.release, r.release) AS release,
       coalesce(z.archives, 0) AS archives,
       coalesce(m.members, 0) AS members,
       coalesce(z.damaged, 0) AS damaged,
       r.failing_rows
FROM (SELECT release, count(*) AS archives, count(code) AS damaged FROM zip_check GROUP BY release) z
LEFT JOIN (SELECT release, count(member) AS members FROM archive_members GROUP BY release) m ON m.release = z.release
FULL JOIN release_rule_counts r ON r.release = z.release
"""


def archive_health_by_release(spark: SparkSession, root: str) -> DataFrame:
    """Per release, its archives, their zip members and the damaged ones next to failing manifest rows, asked in SQL."""
    register_views(spark, root)
    return spark.sql(ARCHIVE_HEALTH_SQL)
