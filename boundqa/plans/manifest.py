"""Manifest jobs: loading, each rule on its own, the combined check and its summaries."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundqa.functions import rules as R
from boundqa.operators import manifest_rules as MR
from boundqa.plans.common import (
    CHECKED_MANIFEST_SQL, LOADED_MANIFEST_SQL, checked_manifest, codes, listing, loaded_manifest,
    url_statuses,
)
from boundqa.session import new_output_dir
from boundqa.sources import manifest as src
from boundqa.sources.tables import read_table
from boundqa.sources.workbooks import load_workbooks

_KEY = ["release", "row_id"]


def manifest_load(spark: SparkSession, root: str) -> DataFrame:
    """Each release's chosen workbook, missing tokens as null, copies dropped."""
    return loaded_manifest(spark, root).select(*src.LOADED_COLUMNS)


def read_workbooks(spark: SparkSession, root: str, problems: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(manifest rows, releases) read from the workbook files; ``releases`` are those whose workbook could be read.

    Workbooks that can't be read are written as a CSV table of release, workbook
    and error to the folder ``problems`` (by default a new one in the checkpoint
    directory); if there are any, a warning names it.
    """
    workbooks = read_table(spark, root, "workbooks")
    rows, unreadable = load_workbooks(workbooks)
    target = problems or new_output_dir(spark, "unreadable-workbooks")
    unreadable.write.csv(target, header=True)
    if count := unreadable.count():
        warnings.warn(f"{count} workbooks could not be read; see {target}", stacklevel=3)
    return rows, workbooks.select("release").distinct().join(unreadable, "release", "left_anti")


def workbook_load(spark: SparkSession, root: str, problems: str | None = None) -> DataFrame:
    """Each release's manifest, read from its workbook file; see ``read_workbooks`` for those that can't be read."""
    return read_workbooks(spark, root, problems)[0]


def correction_progress(spark: SparkSession, root: str, problems: str | None = None) -> DataFrame:
    """Findings of the manifests as loaded earlier next to those of the workbooks as they are now."""
    rows, readable = read_workbooks(spark, root, problems)
    known = loaded_manifest(spark, root).join(readable, "release", "left_semi")
    statuses = url_statuses(spark, root)
    before, after = (MR.manifest_check(m, codes(spark, root), listing(spark, root), statuses) for m in (known, rows))
    return MR.finding_changes(before, after)


def expected_path(spark: SparkSession, root: str) -> DataFrame:
    """Where each row's archive should be: level without spaces, a slash, the file name."""
    return MR.with_expected_path(loaded_manifest(spark, root)).select(*_KEY, "rel_path")


def name_length_check(spark: SparkSession, root: str) -> DataFrame:
    m = loaded_manifest(spark, root)
    return m.select(*_KEY, R.name_length_failed(F.col("file_name")).alias("failed"))


def iso_check(spark: SparkSession, root: str) -> DataFrame:
    out = MR.iso_flags(loaded_manifest(spark, root), codes(spark, root))
    return out.select(*_KEY, "code", F.col("fail_iso_unknown").alias("failed"))


def file_exists_check(spark: SparkSession, root: str) -> DataFrame:
    out = MR.exists_flags(loaded_manifest(spark, root), listing(spark, root))
    return out.select(*_KEY, "rel_path", F.col("fail_file_missing").alias("failed"))


def source_check(spark: SparkSession, root: str) -> DataFrame:
    m = loaded_manifest(spark, root)
    return m.select(*_KEY, R.source_missing(F.col("source_1"), F.col("source_2")).alias("failed"))


def license_check(spark: SparkSession, root: str) -> DataFrame:
    m = loaded_manifest(spark, root)
    return m.select(*_KEY, R.license_unknown(F.col("license")).alias("failed"))


def license_detail_check(spark: SparkSession, root: str) -> DataFrame:
    m = loaded_manifest(spark, root)
    return m.select(*_KEY, R.license_detail_missing(F.col("license"), F.col("license_detail")).alias("failed"))


def license_url_check(spark: SparkSession, root: str) -> DataFrame:
    out = MR.url_flags(loaded_manifest(spark, root), url_statuses(spark, root), "license_url", "lu")
    return out.select(*_KEY, F.col("lu_status").alias("status"), F.col("fail_lu").alias("failed"))


def source_url_check(spark: SparkSession, root: str) -> DataFrame:
    out = MR.url_flags(loaded_manifest(spark, root), url_statuses(spark, root), "source_url", "su")
    return out.select(*_KEY, F.col("su_status").alias("status"), F.col("fail_su").alias("failed"))


def staging_check(spark: SparkSession, root: str) -> DataFrame:
    out = MR.exists_flags(loaded_manifest(spark, root), listing(spark, root))
    out = MR.repeat_flags(out)
    return out.select(*_KEY, (F.col("fail_file_missing") | F.col("repeated")).alias("failed"))


CHECK_COLUMNS = _KEY + ["file_name"] + MR.RULE_COLUMNS + ["n_failed"]


def check_view(checked: DataFrame) -> DataFrame:
    """The checked table with one boolean per rule under the rule's name."""
    return checked.select(*_KEY, "file_name", *[F.col(MR.flag(c)).alias(c) for c in MR.RULE_COLUMNS], "n_failed")


def manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """All eight rules plus the staging flag on every loaded row."""
    return check_view(checked_manifest(spark, root))


def manifest_findings(spark: SparkSession, root: str) -> DataFrame:
    return MR.manifest_findings(checked_manifest(spark, root))


def manifest_summary(spark: SparkSession, root: str) -> DataFrame:
    return MR.manifest_summary(checked_manifest(spark, root))


def release_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return MR.release_rule_counts(checked_manifest(spark, root))


def country_codes(spark: SparkSession, root: str) -> DataFrame:
    return codes(spark, root)


def release_listing(spark: SparkSession, root: str) -> DataFrame:
    return listing(spark, root)


def select_files(spark: SparkSession, root: str, boundaries: bool = True) -> DataFrame:
    return src.select_files(read_table(spark, root, "release_files"), boundaries)


def select_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The files a run needs when boundary checks are off: the manifest workbooks."""
    return select_files(spark, root, boundaries=False)


# DuckDB oracle queries, one per job above, over views named as the tables.
MANIFEST_LOAD_SQL = f"""WITH {LOADED_MANIFEST_SQL}
SELECT release, row_id, workbook, file_name, boundary_level, source_1, source_2, license,
       license_detail, license_url, source_url, boundary_type, boundary_year, comments FROM loaded"""

EXPECTED_PATH_SQL = f"""WITH {LOADED_MANIFEST_SQL}
SELECT release, row_id, replace(boundary_level, ' ', '') || '/' || file_name AS rel_path FROM loaded"""

MANIFEST_CHECK_SQL = f"""WITH {CHECKED_MANIFEST_SQL}
SELECT release, row_id, file_name, name_length, iso_unknown, file_missing, source_missing,
       license_unknown, license_detail, license_url, source_url, staging, n_failed FROM checked"""

RULE_CHECK_SQL = {
    "name_length_check": "SELECT release, row_id, name_length AS failed FROM checked",
    "iso_check": "SELECT release, row_id, code, iso_unknown AS failed FROM checked",
    "file_exists_check": "SELECT release, row_id, rel_path, file_missing AS failed FROM checked",
    "source_check": "SELECT release, row_id, source_missing AS failed FROM checked",
    "license_check": "SELECT release, row_id, license_unknown AS failed FROM checked",
    "license_detail_check": "SELECT release, row_id, license_detail AS failed FROM checked",
    "license_url_check": "SELECT release, row_id, license_url_status AS status, license_url AS failed FROM checked",
    "source_url_check": "SELECT release, row_id, source_url_status AS status, source_url AS failed FROM checked",
    "staging_check": "SELECT release, row_id, staging AS failed FROM checked",
}
RULE_CHECK_SQL = {k: f"WITH {CHECKED_MANIFEST_SQL}\n{v}" for k, v in RULE_CHECK_SQL.items()}

MANIFEST_FINDINGS_SQL = f"""WITH {CHECKED_MANIFEST_SQL}
SELECT release, row_id, rule, category FROM (
  SELECT release, row_id, 'NAME_LENGTH' AS rule, 'name' AS category FROM checked WHERE name_length
  UNION ALL SELECT release, row_id, 'ISO_UNKNOWN', 'iso' FROM checked WHERE iso_unknown
  UNION ALL SELECT release, row_id, 'FILE_MISSING', 'existence' FROM checked WHERE file_missing
  UNION ALL SELECT release, row_id, 'SOURCE_MISSING', 'source' FROM checked WHERE source_missing
  UNION ALL SELECT release, row_id, 'LICENSE_UNKNOWN', 'licence' FROM checked WHERE license_unknown
  UNION ALL SELECT release, row_id, 'LICENSE_DETAIL', 'licence' FROM checked WHERE license_detail
  UNION ALL SELECT release, row_id, 'LICENSE_URL', 'licence' FROM checked WHERE license_url
  UNION ALL SELECT release, row_id, 'SOURCE_URL', 'link' FROM checked WHERE source_url
  UNION ALL SELECT release, row_id, 'STAGING', NULL FROM checked WHERE staging)"""

MANIFEST_SUMMARY_SQL = f"""WITH {CHECKED_MANIFEST_SQL}
SELECT release, count(*) AS rows, NOT bool_or(name_length) AS name_ok, NOT bool_or(iso_unknown) AS iso_ok,
  NOT bool_or(file_missing) AS exists_ok, NOT bool_or(source_missing) AS source_ok,
  NOT bool_or(license_unknown OR license_detail OR license_url) AS license_ok,
  NOT bool_or(source_url) AS link_ok, max(n_failed) = 0 AS passed
FROM checked GROUP BY release"""

RELEASE_RULE_COUNTS_SQL = f"""WITH {CHECKED_MANIFEST_SQL}
SELECT release, count(*) AS rows, count(*) FILTER (name_length) AS name_length,
  count(*) FILTER (iso_unknown) AS iso_unknown, count(*) FILTER (file_missing) AS file_missing,
  count(*) FILTER (source_missing) AS source_missing, count(*) FILTER (license_unknown) AS license_unknown,
  count(*) FILTER (license_detail) AS license_detail, count(*) FILTER (license_url) AS license_url,
  count(*) FILTER (source_url) AS source_url, count(*) FILTER (n_failed > 0) AS failing_rows,
  count(*) FILTER (n_failed > 0) = 0 AS passed
FROM checked GROUP BY release"""

COUNTRY_CODES_SQL = """SELECT alpha3, min(name) AS name FROM countries WHERE alpha3 IS NOT NULL GROUP BY alpha3"""

RELEASE_LISTING_SQL = """SELECT release, rel_path, bool_or(is_dir) AS is_dir, max(size) AS size
FROM release_files GROUP BY release, rel_path"""

SELECT_FILES_SQL = """SELECT DISTINCT release, rel_path,
  (starts_with(rel_path, 'metadata/') AND lower(rel_path) LIKE '%.xlsx') AS workbook
FROM release_files WHERE NOT is_dir"""

SELECT_WORKBOOKS_SQL = """SELECT DISTINCT release, rel_path,
  (starts_with(rel_path, 'metadata/') AND lower(rel_path) LIKE '%.xlsx') AS workbook
FROM release_files WHERE NOT is_dir AND lower(rel_path) LIKE '%.xlsx'"""
