"""Archive verdict jobs, findings, wide views, the per-release report and boundary picks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boundqa.functions import rules as R
from boundqa.operators import manifest_rules as MR
from boundqa.operators import verdicts as V
from boundqa.plans.archives import bounds_of, crs_check_of, decoded, first_envelopes_of, layer_flags
from boundqa.plans.common import checked_manifest, loaded_manifest
from boundqa.plans.geometry import status_of_features
from boundqa.session import materialize, new_output_dir
from boundqa.sources import archives as A
from boundqa.sources.manifest import LOADED_COLUMNS
from boundqa.sources.tables import read_table


def archive_results(spark: SparkSession, root: str, only_named: bool = False) -> tuple[DataFrame, DataFrame]:
    """(verdicts, feature status) from one decoding of the archives.

    With ``only_named`` only archives some loaded manifest row points to are
    read and decoded.
    """
    return results_of_decoded(decoded(spark, root, only_named))


def results_of_decoded(d: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(verdicts, feature status) from a decoded archive table."""
    f = A.features(d)
    status = status_of_features(f)
    layers = layer_flags(A.layers(d))
    bounds = bounds_of(first_envelopes_of(f))
    scan = V.scan_until_failure(status)
    return materialize(V.archive_verdict(layers, bounds, scan)), status


def scan_until_failure(spark: SparkSession, root: str) -> DataFrame:
    _, status = archive_results(spark, root)
    return V.scan_until_failure(status)


def archive_verdict(spark: SparkSession, root: str) -> DataFrame:
    verdicts, _ = archive_results(spark, root)
    return verdicts


def archive_checks(spark: SparkSession, root: str) -> DataFrame:
    """archive_check rows, decoding only archives the manifest names."""
    verdicts, _ = archive_results(spark, root, only_named=True)
    paths = MR.with_expected_path(loaded_manifest(spark, root))
    return materialize(V.archive_check(paths, verdicts))


def archive_check(spark: SparkSession, root: str) -> DataFrame:
    return archive_checks(spark, root)


def archive_findings(spark: SparkSession, root: str) -> DataFrame:
    return V.archive_findings(archive_checks(spark, root))


def issue_pivot(spark: SparkSession, root: str) -> DataFrame:
    return V.issue_pivot(checked_manifest(spark, root), archive_checks(spark, root))


def issue_pivot_by_message(spark: SparkSession, root: str) -> DataFrame:
    checked = checked_manifest(spark, root)
    findings = V.findings_long(checked, archive_checks(spark, root))
    return V.issue_pivot_by_message(checked, findings)


def correction_list(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest and archive finding with the value, feature or bounds that caused it and a sentence about it."""
    checked = materialize(checked_manifest(spark, root))
    d = decoded(spark, root, only_named=True)
    verdicts, status = results_of_decoded(d)
    return V.correction_list(checked, V.archive_check(checked, verdicts), crs_check_of(A.layers(d)),
                             bounds_of(first_envelopes_of(A.features(d))), V.scan_until_failure(status))


REPORT_COLUMNS = LOADED_COLUMNS + ["findings", "errors", "warning"]


def report_of(checked: DataFrame, checks: DataFrame) -> DataFrame:
    return V.joined_codes(checked, checks).select(*REPORT_COLUMNS)


def release_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Each loaded manifest row with its rule findings and archive verdict as text.

    The rows are also written as CSV under ``path`` (by default a new folder in
    the checkpoint directory), one folder per release, with a header.
    """
    report = materialize(report_of(checked_manifest(spark, root), archive_checks(spark, root)))
    write_report(report, path or new_output_dir(spark, "release-report"))
    return report


def release_report_locations(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the report and return (release, location) for every release written."""
    report = materialize(report_of(checked_manifest(spark, root), archive_checks(spark, root)))
    return write_report(report, path or new_output_dir(spark, "release-report"))


#: Null is written as nothing and the empty text as two quotes, so both come back as they were.
CSV_OPTIONS = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "lineSep": "\n", "encoding": "UTF-8",
}
#: Characters that Spark writes as % and their hexadecimal code in the folder names of partitions.
ESCAPED_IN_FOLDERS = "%\"#'*/:=?\\{[]^\x7f" + "".join(map(chr, range(1, 32)))


def folder_name(column: str) -> Column:
    """The folder that ``partitionBy`` gives a row's value of ``column``."""
    name = F.col(column).cast("string")
    for char in ESCAPED_IN_FOLDERS:
        name = F.replace(name, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.concat(F.lit(f"{column}="), name)


def write_report(report: DataFrame, path: str, by: list[str] | None = None) -> DataFrame:
    """Write the report as CSV, one folder per release, rows in row_id order.

    Rows are range-partitioned by (release, row_id), so a very large release is
    written by several tasks whose files, in name order, keep row_id order.
    ``path`` must not exist yet, so no earlier report is lost.  Returns (release, location) for every release written.
    """
    by = by or ["release"]
    n = report.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (
        report.repartitionByRange(int(n), *by, "row_id").sortWithinPartitions(*by, "row_id")
        .write.options(**CSV_OPTIONS).partitionBy(*by).csv(path)
    )
    base = path.rstrip("/")
    loc = F.concat(F.lit(base + "/"), *[x for c in by for x in (folder_name(c), F.lit("/"))])
    return report.select(*by).distinct().withColumn("location", loc)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back with the schema it was written with."""
    schema = ", ".join(f"{c} {'bigint' if c in ('row_id', 'run_id') else 'string'}"
                       for c in REPORT_COLUMNS + ["run_id"])
    # With another text for null than the empty one, Spark tells nothing from two quotes.
    return spark.read.options(**CSV_OPTIONS | {"nullValue": "\0"}, multiLine="true").schema(schema).csv(path)


def passing_archives(spark: SparkSession, root: str, per_release: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(latest passing archive per country and level, the decoded archives, the status of their features).

    With ``per_release``, each release gives its own latest passing archive.
    Only archives of manifest rows that pass every rule are decoded.
    """
    good = materialize(MR.with_expected_path(checked_manifest(spark, root, keep_loaded_at=True).filter("n_failed = 0")))
    d = A.decode_archives(A.named_archives(read_table(spark, root, "archives"), good))
    verdicts, status = results_of_decoded(d)
    cand = good.join(verdicts.filter(F.size("errors") == 0), ["release", "rel_path"]).select(
        R.iso_code(F.col("file_name")).alias("alpha3"), R.level_key(F.col("boundary_level")).alias("level"),
        "release", "row_id", "loaded_at", "rel_path")
    key = F.struct("loaded_at", "release", (-F.col("row_id")).alias("neg_row"))
    best = F.max_by(F.struct("release", "row_id", "loaded_at", "rel_path"), key)
    scope = ["alpha3", "level"] + [F.col("release").alias("of")] * per_release
    latest = cand.groupBy(*scope).agg(best.alias("b")).select("alpha3", "level", "b.*")
    return materialize(latest), d, status


def latest_passing_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Per country code and level, the latest-loaded release whose row passes everything."""
    return passing_archives(spark, root)[0].drop("rel_path")
