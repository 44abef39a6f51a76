"""Reporting jobs over the checks: coverage, licence use, trends, workbooks and the release gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundqa.functions import rules as R
from boundqa.operators import manifest_rules as MR
from boundqa.plans.common import (
    CHECKED_MANIFEST_SQL, LOADED_MANIFEST_SQL, checked_manifest, codes, loaded_manifest,
)
from boundqa.session import session_time_zone
from boundqa.sources.tables import read_table


def country_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per valid country code: releases, rows and failing rows that name it, and its levels."""
    checked = checked_manifest(spark, root)
    per = checked.groupBy("code").agg(
        F.countDistinct("release").alias("releases"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("n_failed") > 0, 1)).alias("failing_rows"),
        F.array_sort(F.collect_set(R.level_key(F.col("boundary_level")))).alias("levels"),
    )
    c = codes(spark, root)
    return c.join(per, c.alpha3 == per.code, "left").select(
        "alpha3", "name",
        F.coalesce("releases", F.lit(0)).alias("releases"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("failing_rows", F.lit(0)).alias("failing_rows"),
        F.coalesce("levels", F.array().cast("array<string>")).alias("levels"),
    )


def license_usage(spark: SparkSession, root: str) -> DataFrame:
    """How licence values spread over loaded rows, null being one value, and which are accepted."""
    m = loaded_manifest(spark, root)
    return m.groupBy("license").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("release").alias("releases"),
    ).withColumn("allowed", ~R.license_unknown(F.col("license")))


def release_fail_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month (UTC) of loading: releases, passing releases, rows and failing rows."""
    checked = checked_manifest(spark, root, keep_loaded_at=True)
    counts = MR.release_rule_counts(checked)
    loaded_at = checked.groupBy("release").agg(F.max("loaded_at").alias("loaded_at"))
    utc = F.to_utc_timestamp(F.col("loaded_at"), session_time_zone(spark))
    month = F.trunc(F.to_date(utc), "month")
    return (
        counts.join(loaded_at, "release")
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("releases"),
            F.count(F.when(F.col("passed"), 1)).alias("passed"),
            F.sum("rows").alias("rows"),
            F.sum("failing_rows").alias("failing_rows"),
        )
    )


def workbook_versions(spark: SparkSession, root: str) -> DataFrame:
    """Releases with their workbooks: which is checked, which is the latest upload."""
    m = read_table(spark, root, "manifests")
    per_book = m.groupBy("release", "workbook").agg(
        F.countDistinct("sheet_row").alias("rows"), F.max("loaded_at").alias("loaded_at"))
    latest_key = F.struct((-F.unix_micros("loaded_at")).alias("t"), F.col("workbook"))
    out = per_book.groupBy("release").agg(
        F.count(F.lit(1)).cast("int").alias("workbooks"),
        F.min("workbook").alias("chosen"),
        F.min_by("workbook", latest_key).alias("latest"),
        F.min_by("rows", F.col("workbook")).alias("chosen_rows"),
    )
    return out.withColumn("chosen_is_latest", F.col("chosen") == F.col("latest"))


def gate_of(requests: DataFrame, release_files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per requested release name: files, loaded manifest rows and whether it can be checked."""
    names = requests.select("release").distinct()
    files = (
        release_files.filter(~F.col("is_dir")).join(names, "release", "left_semi")
        .groupBy("release").agg(F.countDistinct("rel_path").alias("files"))
    )
    rows = loaded.join(names, "release", "left_semi").groupBy("release").agg(F.count(F.lit(1)).alias("manifest_rows"))
    out = names.join(files, "release", "left").join(rows, "release", "left")
    return out.select(
        "release",
        F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("manifest_rows", F.lit(0)).alias("manifest_rows"),
    ).withColumn("checked", (F.col("files") > 0) & (F.col("manifest_rows") > 0))


def release_gate(spark: SparkSession, root: str) -> DataFrame:
    return gate_of(read_table(spark, root, "release_requests"), read_table(spark, root, "release_files"),
                   loaded_manifest(spark, root))


COUNTRY_COVERAGE_SQL = f"""WITH {CHECKED_MANIFEST_SQL},
codes_named AS (SELECT alpha3, min(name) AS name FROM countries WHERE alpha3 IS NOT NULL GROUP BY alpha3),
per AS (SELECT code, count(DISTINCT release) AS releases, count(*) AS rows,
               count(*) FILTER (n_failed > 0) AS failing_rows,
               list_sort(list_distinct(list(replace(boundary_level, ' ', '')) FILTER (boundary_level IS NOT NULL))) AS levels
        FROM checked GROUP BY code)
SELECT c.alpha3, c.name, coalesce(p.releases, 0) AS releases, coalesce(p.rows, 0) AS rows,
       coalesce(p.failing_rows, 0) AS failing_rows, coalesce(p.levels, []::VARCHAR[]) AS levels
FROM codes_named c LEFT JOIN per p ON p.code = c.alpha3"""

LICENSE_USAGE_SQL = f"""WITH {LOADED_MANIFEST_SQL}
SELECT license, count(*) AS rows, count(DISTINCT release) AS releases,
  coalesce(license IN ('Public Domain', 'Open Data Commons Open Database License 1.0',
      'Creative Commons Attribution-ShareAlike 2.0', 'Creative Commons Attribution-ShareAlike 3.0',
      'Creative Commons Attribution 3.0 IGO', 'Creative Commons Attribution 4.0 International',
      'Creative Commons Attribution - NonCommercial 4.0 International (CC BY-NC 4.0)', 'Other'), false) AS allowed
FROM loaded GROUP BY license"""

RELEASE_FAIL_TREND_SQL = f"""WITH {CHECKED_MANIFEST_SQL},
per AS (SELECT release, max(loaded_at) AS loaded_at, count(*) AS rows,
               count(*) FILTER (n_failed > 0) AS failing_rows FROM checked GROUP BY release)
SELECT CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS releases,
       count(*) FILTER (failing_rows = 0) AS passed, sum(rows) AS rows, sum(failing_rows) AS failing_rows
FROM per GROUP BY 1"""

WORKBOOK_VERSIONS_SQL = """WITH per_book AS (
  SELECT release, workbook, count(DISTINCT sheet_row) AS rows, max(loaded_at) AS loaded_at
  FROM manifests GROUP BY release, workbook)
SELECT release, CAST(count(*) AS INTEGER) AS workbooks, min(workbook) AS chosen,
       arg_min(workbook, (-epoch_us(loaded_at), workbook)) AS latest,
       arg_min(rows, workbook) AS chosen_rows,
       min(workbook) = arg_min(workbook, (-epoch_us(loaded_at), workbook)) AS chosen_is_latest
FROM per_book GROUP BY release"""

RELEASE_GATE_SQL = f"""WITH {LOADED_MANIFEST_SQL},
names AS (SELECT DISTINCT release FROM release_requests),
files AS (SELECT release, count(DISTINCT rel_path) AS files FROM release_files WHERE NOT is_dir GROUP BY release),
rows_ AS (SELECT release, count(*) AS manifest_rows FROM loaded GROUP BY release)
SELECT n.release, coalesce(f.files, 0) AS files, coalesce(r.manifest_rows, 0) AS manifest_rows,
       coalesce(f.files, 0) > 0 AND coalesce(r.manifest_rows, 0) > 0 AS checked
FROM names n LEFT JOIN files f ON f.release = n.release LEFT JOIN rows_ r ON r.release = n.release"""
