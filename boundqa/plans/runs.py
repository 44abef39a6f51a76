"""Whole check runs per request, written once, resumable after a stop.

Output layout under a base folder:

* ``outcomes/attempt=<id>/`` -- Parquet, one row per run of that attempt;
  Spark's ``_SUCCESS`` file there commits the attempt.
* ``reports/attempt=<id>/run_id=<n>/release=<name>/`` -- the CSV report of
  each checked run, written before the outcomes of the same attempt.

Readers only look at committed attempts, so a stop part way leaves nothing
visible, and a later run redoes exactly the runs that no committed attempt
holds.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundqa.operators import manifest_rules as MR
from boundqa.operators import verdicts as V
from boundqa.plans.analytics import gate_of
from boundqa.plans.common import codes, url_statuses
from boundqa.plans.verdicts import REPORT_COLUMNS, report_of, results_of_decoded, write_report
from boundqa.session import materialize, new_output_dir
from boundqa.sources import archives as A
from boundqa.sources.manifest import load_manifest, release_listing
from boundqa.sources.tables import read_table

OUTCOME_COLUMNS = ["run_id", "release", "checked", "rows", "failing_rows", "manifest_passed",
                   "archive_errors", "archive_warnings"]
OUTCOME_SCHEMA = ("run_id bigint, release string, checked boolean, rows bigint, failing_rows bigint, "
                  "manifest_passed boolean, archive_errors bigint, archive_warnings bigint")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_attempts(spark: SparkSession, base: str) -> list[str]:
    """Outcome folders of attempts that finished (their ``_SUCCESS`` exists)."""
    fs, root = _fs(spark, f"{base.rstrip('/')}/outcomes")
    if not fs.exists(root):
        return []
    jvm = spark._jvm
    done = []
    for status in fs.listStatus(root):
        path = status.getPath()
        if status.isDirectory() and path.getName().startswith("attempt=") \
                and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            done.append(path.toString())
    return sorted(done)


def read_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """All committed run outcomes, one row per run_id."""
    paths = committed_attempts(spark, base)
    if not paths:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    rows = spark.read.schema(OUTCOME_SCHEMA).parquet(*paths)
    return rows.dropDuplicates(["run_id"]).select(*OUTCOME_COLUMNS)


def _default_base(spark: SparkSession) -> str:
    return new_output_dir(spark, "release-checks")


def release_ranges(requests: DataFrame, releases: int) -> list[tuple[str, str]]:
    """(lowest, highest) name of each group of about ``releases`` requested releases, in name order."""
    names = requests.select("release").distinct()
    groups = max(1, -(-names.count() // releases))
    dealt = names.repartitionByRange(groups, "release").select("release", F.spark_partition_id().alias("group"))
    return sorted((r["low"], r["high"]) for r in dealt.groupBy("group").agg(
        F.min("release").alias("low"), F.max("release").alias("high")).collect())


def check_runs(spark: SparkSession, root: str, requests: DataFrame, statuses: DataFrame | None = None,
               names: tuple[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(outcomes, report rows per run) for the given requests.

    With ``names``, the lowest and highest requested release, only rows of the
    releases between them are read.  ``statuses`` are URL statuses found before.

    The manifest is checked only for releases that pass the gate, archives are
    decoded only for rows of releases some run checks with boundaries on, and
    URL statuses are resolved once for all runs.
    """
    asked = F.lit(True) if names is None else F.col("release").between(*names)
    requests = materialize(requests)
    loaded = load_manifest(read_table(spark, root, "manifests").where(asked))
    gate = gate_of(requests, read_table(spark, root, "release_files").where(asked), loaded)
    checked_names = gate.filter("checked").select("release")
    boundary_names = requests.filter("check_boundary").select("release").distinct().join(
        checked_names, "release", "left_semi")

    loaded_c = loaded.join(checked_names, "release", "left_semi")
    checked = materialize(MR.manifest_check(loaded_c, codes(spark, root),
                                            release_listing(read_table(spark, root, "release_files").where(asked)),
                                            statuses or url_statuses(spark, root)))
    counts = checked.groupBy("release").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("n_failed") > 0, 1)).alias("failing_rows"))
    passed = MR.manifest_summary(checked).select("release", "passed")

    paths = MR.with_expected_path(loaded_c.join(boundary_names, "release", "left_semi"))
    archives = A.named_archives(read_table(spark, root, "archives").where(asked), paths)
    verdicts, _ = results_of_decoded(A.decode_archives(archives))
    checks = materialize(V.archive_check(paths, verdicts))
    arch = checks.groupBy("release").agg(
        F.count(F.when(F.size("errors") > 0, 1)).alias("archive_errors"),
        F.count(F.when(F.col("warning").isNotNull(), 1)).alias("archive_warnings"))

    j = (
        requests.select("run_id", "release", "check_meta", "check_boundary")
        .join(gate.select("release", "checked"), "release", "left")
        .join(counts, "release", "left").join(passed, "release", "left").join(arch, "release", "left")
    )
    ok = F.col("checked")
    outcomes = j.select(
        "run_id", "release", F.coalesce(ok, F.lit(False)).alias("checked"),
        F.when(ok, F.coalesce("rows", F.lit(0))).cast("bigint").alias("rows"),
        F.when(ok, F.coalesce("failing_rows", F.lit(0))).cast("bigint").alias("failing_rows"),
        F.when(ok & F.col("check_meta"), F.coalesce("passed", F.lit(True))).alias("manifest_passed"),
        F.when(ok & F.col("check_boundary"), F.coalesce("archive_errors", F.lit(0))).cast("bigint").alias("archive_errors"),
        F.when(ok & F.col("check_boundary"), F.coalesce("archive_warnings", F.lit(0))).cast("bigint").alias("archive_warnings"),
    )

    report = report_of(checked, checks)
    runs = j.filter(F.coalesce(ok, F.lit(False))).select("run_id", "release", "check_meta", "check_boundary")
    per_run = report.join(runs, "release").select(
        "run_id", *[c for c in REPORT_COLUMNS if c not in ("findings", "errors", "warning")],
        F.when(F.col("check_meta"), F.col("findings")).otherwise(F.lit("")).alias("findings"),
        F.when(F.col("check_boundary"), F.col("errors")).otherwise(F.lit("")).alias("errors"),
        F.when(F.col("check_boundary"), F.col("warning")).otherwise(F.lit("")).alias("warning"),
    )
    return outcomes, per_run


def run_attempt(spark: SparkSession, root: str, requests: DataFrame, base: str, attempt: str,
                statuses: DataFrame | None = None, names: tuple[str, str] | None = None) -> None:
    """Check the given requests and commit them as one attempt (reports first, outcomes last)."""
    outcomes, per_run = check_runs(spark, root, requests, statuses, names)
    base = base.rstrip("/")
    write_report(per_run, f"{base}/reports/attempt={attempt}", by=["run_id", "release"])
    outcomes.write.mode("errorifexists").parquet(f"{base}/outcomes/attempt={attempt}")


def release_check(spark: SparkSession, root: str, out: str | None = None, releases: int = 500) -> DataFrame:
    """One outcome row per requested run; reports are written per checked run.

    Runs are checked and committed by groups of about ``releases`` releases.
    Those already committed under ``out`` are not recomputed, so calling this
    again on the same folder (after a stop, or at all) finishes only the missing
    groups and otherwise changes nothing.
    """
    base = out or _default_base(spark)
    requests = read_table(spark, root, "release_requests")
    done = read_outcomes(spark, base).select("run_id")
    todo = materialize(requests.join(done, "run_id", "left_anti"))
    if not todo.isEmpty():
        statuses = url_statuses(spark, root)
        for names in release_ranges(todo, releases):
            run_attempt(spark, root, todo.where(F.col("release").between(*names)), base, uuid.uuid4().hex, statuses, names)
    return read_outcomes(spark, base).join(requests.select("run_id"), "run_id", "left_semi")


def resume_release_checks(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Finish an earlier release_check into ``out`` that stopped part way."""
    return release_check(spark, root, out)


def committed_reports(spark: SparkSession, base: str) -> list[str]:
    """Report folders of committed attempts."""
    return [p.replace("/outcomes/", "/reports/") for p in committed_attempts(spark, base)]
