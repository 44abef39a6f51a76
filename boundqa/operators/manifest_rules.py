"""The eight manifest rules, the staging flag and their per-release summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.functions import rules as R

RULE_COLUMNS = [col for _, col, _ in R.MANIFEST_RULES]
SCORED_RULES = RULE_COLUMNS[:8]


def flag(rule: str) -> str:
    """Name of the failure flag of a rule in the checked table; values keep their own names."""
    return f"fail_{rule}"


def with_expected_path(loaded: DataFrame) -> DataFrame:
    return loaded.withColumn("rel_path", R.expected_path(F.col("boundary_level"), F.col("file_name")))


def iso_flags(loaded: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds ``code`` and ``fail_iso_unknown``."""
    lookup = codes.select("alpha3").withColumn("_known", F.lit(True))
    out = loaded.withColumn("code", R.iso_code(F.col("file_name")))
    return (
        out.join(lookup, out.code == lookup.alpha3, "left")
        .withColumn("fail_iso_unknown", F.col("_known").isNull())
        .drop("alpha3", "_known")
    )


def exists_flags(loaded: DataFrame, listing: DataFrame) -> DataFrame:
    """Adds ``fail_file_missing``: the expected path is null or not listed for the release."""
    listed = listing.select("release", F.col("rel_path").alias("_listed_path")).distinct()
    listed = listed.withColumn("_listed", F.lit(True))
    out = loaded if "rel_path" in loaded.columns else with_expected_path(loaded)
    return (
        out.join(listed, (out.release == listed.release) & (out.rel_path == listed._listed_path), "left")
        .drop(listed.release)
        .withColumn("fail_file_missing", F.col("_listed").isNull())
        .drop("_listed_path", "_listed")
    )


def url_flags(loaded: DataFrame, status: DataFrame, column: str, prefix: str) -> DataFrame:
    """Adds ``<prefix>_status`` and ``fail_<prefix>`` for one URL column.

    One URL may be shared by a large share of rows; adaptive execution splits
    that skewed join partition.
    """
    s = status.select(F.col("url").alias(f"_{prefix}_url"), F.col("status").alias(f"{prefix}_status"))
    out = loaded.join(s, loaded[column] == s[f"_{prefix}_url"], "left").drop(f"_{prefix}_url")
    return out.withColumn(f"fail_{prefix}", R.url_failed(F.col(column), F.col(f"{prefix}_status")))


def repeat_flags(loaded: DataFrame) -> DataFrame:
    """Adds ``repeated``: an earlier row of the release used the same non-null file name.

    The first use per name is found with a partial aggregate and joined back,
    so a name repeated by a large share of rows is not sorted in one task.
    """
    first = (
        loaded.filter(F.col("file_name").isNotNull())
        .groupBy("release", "file_name")
        .agg(F.min("row_id").alias("_first_row"))
    )
    return (
        loaded.join(first, ["release", "file_name"], "left")
        .withColumn("repeated", F.coalesce(F.col("row_id") > F.col("_first_row"), F.lit(False)))
        .drop("_first_row")
    )


def manifest_check(loaded: DataFrame, codes: DataFrame, listing: DataFrame, status: DataFrame) -> DataFrame:
    """All rules on every loaded row; no rule suppresses another.

    Output keeps the loaded columns plus ``rel_path``, the statuses, one
    ``fail_<rule>`` boolean per rule, ``n_failed`` (the eight scored rules) and ``code``.
    """
    df = with_expected_path(loaded)
    df = iso_flags(df, codes)
    df = exists_flags(df, listing)
    df = url_flags(df, status, "license_url", "license_url")
    df = url_flags(df, status, "source_url", "source_url")
    df = repeat_flags(df)
    df = df.withColumns({
        "fail_name_length": R.name_length_failed(F.col("file_name")),
        "fail_source_missing": R.source_missing(F.col("source_1"), F.col("source_2")),
        "fail_license_unknown": R.license_unknown(F.col("license")),
        "fail_license_detail": R.license_detail_missing(F.col("license"), F.col("license_detail")),
    })
    df = df.withColumn("fail_staging", F.col("fail_file_missing") | F.col("repeated"))
    return df.withColumn("n_failed", R.count_true([F.col(flag(c)) for c in SCORED_RULES]))


def manifest_findings(checked: DataFrame, *keep: str) -> DataFrame:
    """Long form: one row per failing rule per manifest row, with its category and the columns to ``keep``."""
    entries = [
        F.when(F.col(flag(col)), F.struct(F.lit(code).alias("rule"), F.lit(cat).cast("string").alias("category")))
        for code, col, cat in R.MANIFEST_RULES
    ]
    return (
        checked.select("release", "row_id", *keep, F.explode(F.array_compact(F.array(*entries))).alias("f"))
        .select("release", "row_id", *keep, "f.rule", "f.category")
    )


CATEGORY_FLAGS = {
    "name_ok": ["name_length"],
    "iso_ok": ["iso_unknown"],
    "exists_ok": ["file_missing"],
    "source_ok": ["source_missing"],
    "license_ok": ["license_unknown", "license_detail", "license_url"],
    "link_ok": ["source_url"],
}


def manifest_summary(checked: DataFrame) -> DataFrame:
    """Per release: the six category flags and the overall pass flag."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, cols in CATEGORY_FLAGS.items():
        aggs.append((~F.bool_or(R.any_true([F.col(flag(c)) for c in cols]))).alias(name))
    out = checked.groupBy("release").agg(*aggs)
    return out.withColumn("passed", ~R.any_true([~F.col(f) for f in CATEGORY_FLAGS]))


def release_rule_counts(checked: DataFrame) -> DataFrame:
    """Per release: failing rows per rule, rows failing any scored rule, and the pass flag."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.when(F.col(flag(c)), 1)).alias(c) for c in SCORED_RULES]
    aggs.append(F.count(F.when(F.col("n_failed") > 0, 1)).alias("failing_rows"))
    return checked.groupBy("release").agg(*aggs).withColumn("passed", F.col("failing_rows") == 0)


def finding_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(release, file_name, boundary_level, rule, before, after): rows with each finding in two states of a manifest.

    Both are checked manifests.  Rows are told apart by file name and level, not
    by their place in the sheet, which corrections may move.
    """
    what = ["file_name", "boundary_level"]
    sides = manifest_findings(before, *what).withColumn("now", F.lit(False)).unionByName(
        manifest_findings(after, *what).withColumn("now", F.lit(True)))
    return sides.groupBy("release", *what, "rule").agg(F.count_if(~F.col("now")).alias("before"), F.count_if("now").alias("after"))
