"""Shared inputs of the jobs: the loaded manifest, the listing, URL statuses, rule results.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the input
tables (``manifests.parquet``, ``archives.parquet`` and so on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boundqa.operators import links, manifest_rules
from boundqa.session import materialize
from boundqa.sources import manifest as src
from boundqa.sources.tables import read_table


def loaded_manifest(spark: SparkSession, root: str, keep_loaded_at: bool = False) -> DataFrame:
    return src.load_manifest(read_table(spark, root, "manifests"), keep_loaded_at)


def listing(spark: SparkSession, root: str) -> DataFrame:
    return src.release_listing(read_table(spark, root, "release_files"))


def codes(spark: SparkSession, root: str) -> DataFrame:
    return src.country_codes(read_table(spark, root, "countries"))


def url_statuses(spark: SparkSession, root: str) -> DataFrame:
    """URL statuses, materialised once so every rule and run reads the same result."""
    return materialize(links.url_status(read_table(spark, root, "url_probes")))


def checked_manifest(spark: SparkSession, root: str, keep_loaded_at: bool = False) -> DataFrame:
    return manifest_rules.manifest_check(
        loaded_manifest(spark, root, keep_loaded_at), codes(spark, root),
        listing(spark, root), url_statuses(spark, root),
    )


# DuckDB oracle fragments over the same tables, used by the tests.  They state
# the same rules in plain SQL: the chosen workbook, missing tokens, URL statuses.
_MISSING = "('', 'N/A', 'NA', 'n/a', 'nan', 'NaN', 'NULL', 'null', 'None', '#N/A', '<NA>')"
_FIELDS = ["file_name", "boundary_level", "source_1", "source_2", "license", "license_detail",
           "license_url", "source_url", "boundary_type", "boundary_year", "comments"]

LOADED_MANIFEST_SQL = (
    "loaded AS (SELECT DISTINCT ON (m.release, m.sheet_row) m.release, m.sheet_row AS row_id, m.workbook, "
    + ", ".join(f"CASE WHEN m.{c} IN {_MISSING} THEN NULL ELSE m.{c} END AS {c}" for c in _FIELDS)
    + ", m.loaded_at FROM manifests m JOIN (SELECT release, min(workbook) AS workbook FROM manifests "
    "GROUP BY release) c ON m.release = c.release AND m.workbook = c.workbook)"
)

URL_STATUS_SQL = """
latest AS (
  SELECT url, status, location, probed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY probed_at DESC, status IS NULL, status,
                                 location NULLS FIRST) AS rn
    FROM url_probes) WHERE rn = 1),
chain AS (
  WITH RECURSIVE walk(url, cur, hops) AS (
    SELECT url, url, 0 FROM latest
    UNION ALL
    SELECT w.url, l.location, w.hops + 1 FROM walk w JOIN latest l ON l.url = w.cur
    WHERE l.status IN (301, 302, 303, 307, 308) AND l.location IS NOT NULL AND w.hops <= 10)
  SELECT url, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY url),
url_status AS (
  SELECT c.url, CASE WHEN c.hops > 10 THEN NULL ELSE t.status END AS status, c.hops,
         l.probed_at
  FROM chain c JOIN latest l ON l.url = c.url LEFT JOIN latest t ON t.url = c.cur)
"""

CHECKED_MANIFEST_SQL = f"""
{LOADED_MANIFEST_SQL},
{URL_STATUS_SQL.strip()},
codes AS (SELECT DISTINCT alpha3 FROM countries WHERE alpha3 IS NOT NULL),
listed AS (SELECT DISTINCT release, rel_path FROM release_files),
pathed AS (SELECT *, replace(boundary_level, ' ', '') || '/' || file_name AS rel_path FROM loaded),
firsts AS (SELECT release, file_name, min(row_id) AS first_row FROM loaded
           WHERE file_name IS NOT NULL GROUP BY release, file_name),
flags AS (
  SELECT p.release, p.row_id, p.workbook, p.file_name, p.boundary_level, p.rel_path, p.loaded_at,
    substr(p.file_name, 1, 3) AS code,
    coalesce(length(p.file_name) <> 12, true) AS name_length,
    (substr(p.file_name, 1, 3) NOT IN (SELECT alpha3 FROM codes) OR p.file_name IS NULL) AS iso_unknown,
    (p.rel_path IS NULL OR NOT EXISTS (SELECT 1 FROM listed l WHERE l.release = p.release
                                       AND l.rel_path = p.rel_path)) AS file_missing,
    (p.source_1 IS NULL AND p.source_2 IS NULL) AS source_missing,
    NOT coalesce(p.license IN ('Public Domain', 'Open Data Commons Open Database License 1.0',
      'Creative Commons Attribution-ShareAlike 2.0', 'Creative Commons Attribution-ShareAlike 3.0',
      'Creative Commons Attribution 3.0 IGO', 'Creative Commons Attribution 4.0 International',
      'Creative Commons Attribution - NonCommercial 4.0 International (CC BY-NC 4.0)', 'Other'), false)
      AS license_unknown,
    (p.license IS NOT DISTINCT FROM 'Other' AND coalesce(p.license_detail = '', true)) AS license_detail,
    ls.status AS license_url_status,
    (coalesce(p.license_url = '', true) OR ls.status IS DISTINCT FROM 200) AS license_url,
    ss.status AS source_url_status,
    (coalesce(p.source_url = '', true) OR ss.status IS DISTINCT FROM 200) AS source_url,
    coalesce(p.row_id > f.first_row, false) AS repeated
  FROM pathed p
  LEFT JOIN url_status ls ON ls.url = p.license_url
  LEFT JOIN url_status ss ON ss.url = p.source_url
  LEFT JOIN firsts f ON f.release = p.release AND f.file_name = p.file_name),
checked AS (
  SELECT *, (file_missing OR repeated) AS staging,
    CAST(name_length AS INT) + CAST(iso_unknown AS INT) + CAST(file_missing AS INT)
    + CAST(source_missing AS INT) + CAST(license_unknown AS INT) + CAST(license_detail AS INT)
    + CAST(license_url AS INT) + CAST(source_url AS INT) AS n_failed
  FROM flags)
"""
