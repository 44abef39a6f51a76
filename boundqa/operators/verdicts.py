"""Folding archive findings into verdicts, and verdicts into long and wide findings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.functions import rules as R
from boundqa.operators.manifest_rules import flag

_ARCHIVE = ["release", "rel_path"]


def scan_until_failure(status: DataFrame) -> DataFrame:
    """The feature loop's outcome from set logic: lowest unfixable, unreadable and fixable index.

    A loop in feature order that stops at the first unfixable or unreadable
    feature gives the same answer: ``layer_corrupt`` when an unreadable one
    comes first, ``unfixable`` when an unfixable one does, and a warning when a
    fixable feature comes before either.
    """
    def first(kind):
        return F.min(F.when(F.col("status") == kind, F.col("feature_idx"))).alias(f"first_{kind}")

    s = status.groupBy(*_ARCHIVE).agg(first("unfixable"), first("unreadable"), first("fixable"))
    u, n, f = F.col("first_unfixable"), F.col("first_unreadable"), F.col("first_fixable")
    n_first = n.isNotNull() & (u.isNull() | (n < u))
    u_first = u.isNotNull() & (n.isNull() | (u < n))
    stop = F.least(u, n)
    return s.select(
        *_ARCHIVE, "first_unfixable", "first_unreadable", "first_fixable",
        F.when(n_first, "layer_corrupt").when(u_first, "unfixable").alias("outcome"),
        (f.isNotNull() & (stop.isNull() | (f < stop))).alias("warn"),
    )


def archive_verdict(layers: DataFrame, bounds: DataFrame, scan: DataFrame) -> DataFrame:
    """Ordered error codes and at most one warning per archive.

    ``layers`` has zip_error, read_error and is_wgs84 per archive; ``bounds``
    the first-feature bounds flag; ``scan`` the feature-loop outcome.
    """
    j = (
        layers.select(*_ARCHIVE, "zip_error", "read_error", "is_wgs84")
        .join(bounds.select(*_ARCHIVE, "out_of_bounds"), _ARCHIVE, "left")
        .join(scan.select(*_ARCHIVE, "outcome", "warn"), _ARCHIVE, "left")
    )
    zip_code = F.when(F.col("zip_error") == "not_zip", "ZIP_INVALID").when(F.col("zip_error") == "corrupt", "ZIP_CORRUPT")
    layer_bad = F.col("read_error").isin("no_layer", "no_prj", "no_features")
    collected = F.array_compact(F.array(
        F.when(F.col("is_wgs84") == F.lit(False), F.lit("CRS_WRONG")),
        F.when(F.coalesce(F.col("out_of_bounds"), F.lit(False)), F.lit("OUT_OF_BOUNDS")),
        F.when(F.col("outcome") == "unfixable", F.lit("GEOMETRY_UNFIXABLE")),
    ))
    errors = (
        F.when(zip_code.isNotNull(), F.array(zip_code))
        .when(layer_bad, F.array(F.lit("LAYER_CORRUPT")))
        .when(F.col("outcome") == "layer_corrupt", F.array(F.lit("LAYER_CORRUPT")))
        .otherwise(collected)
    )
    # A zip or layer error ends the checks before any feature is looked at.
    examined = zip_code.isNull() & ~F.coalesce(layer_bad, F.lit(False))
    warning = F.when(examined & F.coalesce(F.col("warn"), F.lit(False)), F.lit("GEOMETRY_FIXABLE"))
    return j.select(*_ARCHIVE, errors.alias("errors"), warning.alias("warning"))


def archive_check(paths: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each manifest row judged on the archive at its own expected path.

    A null path or a path with no archive gives ``["ZIP_INVALID"]``.
    """
    v = verdicts.withColumn("_found", F.lit(True))
    j = paths.select("release", "row_id", "rel_path").join(v, _ARCHIVE, "left")
    return j.select(
        "release", "row_id", "rel_path",
        F.when(F.col("_found").isNull(), F.array(F.lit("ZIP_INVALID"))).otherwise(F.col("errors")).alias("errors"),
        F.when(F.col("_found").isNotNull(), F.col("warning")).alias("warning"),
    )


def archive_findings(checks: DataFrame) -> DataFrame:
    """One row per error code (with its position) and per warning."""
    errs = checks.select("release", "row_id", F.posexplode("errors").alias("position", "code")).select(
        "release", "row_id", "code", F.lit("error").alias("severity"), F.col("position").cast("int"))
    warns = checks.filter(F.col("warning").isNotNull()).select(
        "release", "row_id", F.col("warning").alias("code"), F.lit("warning").alias("severity"),
        F.lit(None).cast("int").alias("position"))
    return errs.unionByName(warns)


PIVOT_CODES = [code for code, _, _ in R.MANIFEST_RULES] + R.ARCHIVE_CODES


def issue_pivot(checked: DataFrame, checks: DataFrame) -> DataFrame:
    """One column per rule code (lower case); the cell holds the code or "".

    The set of codes is fixed, so the wide view is a projection after one
    join on the manifest row key, with no pivot shuffle.
    """
    j = checked.select("release", "row_id", *[flag(c) for _, c, _ in R.MANIFEST_RULES]).join(
        checks.select("release", "row_id", "errors", "warning"), ["release", "row_id"], "left")
    cols = []
    for code, col, _ in R.MANIFEST_RULES:
        cols.append(F.when(F.col(flag(col)), F.lit(code)).otherwise(F.lit("")).alias(code.lower()))
    for code in R.ARCHIVE_CODES:
        hit = F.coalesce(F.array_contains(F.col("errors"), code), F.lit(False)) | F.col("warning").eqNullSafe(code)
        cols.append(F.when(hit, F.lit(code)).otherwise(F.lit("")).alias(code.lower()))
    return j.select("release", "row_id", *cols)


# Report text for each finding code, in the order of the report.
MESSAGES = {
    "NAME_LENGTH": "File name is not exactly 12 characters long (expected XXX_ADMn.zip).",
    "ISO_UNKNOWN": "File name does not start with a known three-letter country code.",
    "FILE_MISSING": "No file is listed at the expected path in the release.",
    "SOURCE_MISSING": "Neither Source 1 nor Source 2 is given.",
    "LICENSE_UNKNOWN": "Licence is not one of the accepted licence names.",
    "LICENSE_DETAIL": "Licence is Other but no licence detail is given.",
    "LICENSE_URL": "Licence source URL is missing or does not answer with HTTP 200.",
    "SOURCE_URL": "Source data URL is missing or does not answer with HTTP 200.",
    "STAGING": "Archive is missing, or an earlier row of the release uses the same file name.",
    "ZIP_INVALID": "Archive is not a zip file.",
    "ZIP_CORRUPT": "Zip archive could not be extracted.",
    "CRS_WRONG": "Projection is not geographic WGS 84 (EPSG 4326).",
    "OUT_OF_BOUNDS": "First feature lies outside longitude -180..180 or latitude -90..90.",
    "GEOMETRY_FIXABLE": "Invalid geometry that a zero-width buffer repairs.",
    "GEOMETRY_UNFIXABLE": "Invalid geometry that cannot be repaired.",
    "LAYER_CORRUPT": "Shapefile layer could not be read (no layer, projection file or features).",
}


def correction_list(checked: DataFrame, checks: DataFrame, crs: DataFrame, bounds: DataFrame, scan: DataFrame) -> DataFrame:
    """Every finding with what caused it, for those who have to correct it.

    ``checked`` and ``checks`` hold the manifest rows and the verdicts of their
    archives; ``crs``, ``bounds`` and ``scan`` what was found in each archive.
    """
    f = findings_long(checked, checks).join(
        checked.select("release", "row_id", "file_name", "license", "license_url", "source_url", "rel_path"), ["release", "row_id"])
    f = f.join(crs.select(*_ARCHIVE, "prj"), _ARCHIVE, "left").join(
        bounds.select(*_ARCHIVE, "xmin", "ymin", "xmax", "ymax"), _ARCHIVE, "left").join(
        scan.select(*_ARCHIVE, "first_fixable", "first_unfixable"), _ARCHIVE, "left")
    code, outside = F.col("code"), F.col("code") == "OUT_OF_BOUNDS"
    value = (F.when(code == "NAME_LENGTH", F.col("file_name")).when(code == "ISO_UNKNOWN", R.iso_code(F.col("file_name")))
             .when(code == "LICENSE_UNKNOWN", F.col("license")).when(code == "LICENSE_URL", F.col("license_url"))
             .when(code == "SOURCE_URL", F.col("source_url")).when(code == "CRS_WRONG", F.col("prj"))
             .when(code.isin("FILE_MISSING", "STAGING", "ZIP_INVALID", "ZIP_CORRUPT", "LAYER_CORRUPT"), F.col("rel_path")))
    measured = F.format_string("%s It spans longitude %.12f to %.12f and latitude %.12f to %.12f.",
                               "message", "xmin", "xmax", "ymin", "ymax")
    return f.select(
        "release", "row_id", "code", value.alias("value"),
        F.when(code == "GEOMETRY_FIXABLE", F.col("first_fixable")).when(
            code == "GEOMETRY_UNFIXABLE", F.col("first_unfixable")).cast("int").alias("feature_idx"),
        *[F.when(outside, F.col(c)).alias(c) for c in ("xmin", "ymin", "xmax", "ymax")],
        F.when(outside, measured).otherwise(F.col("message")).alias("message"))


def findings_long(checked: DataFrame, checks: DataFrame) -> DataFrame:
    """(release, row_id, code, message) for every manifest and archive finding."""
    man = checked.select("release", "row_id", F.explode(F.array_compact(F.array(*[
        F.when(F.col(flag(col)), F.lit(code)) for code, col, _ in R.MANIFEST_RULES]))).alias("code"))
    arc = archive_findings(checks).select("release", "row_id", "code")
    messages = F.create_map(*[x for kv in MESSAGES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return man.unionByName(arc).withColumn("message", messages[F.col("code")])


def issue_pivot_by_message(loaded: DataFrame, findings: DataFrame) -> DataFrame:
    """One column per distinct message text, named by the MD5 of the message.

    Messages are fixed per code, so the pivot has at most sixteen columns; the
    values are listed up front so Spark does not scan for them.
    """
    f = findings.withColumn("key", F.md5("message"))
    keys = sorted({hashlib.md5(m.encode("utf-8")).hexdigest() for m in MESSAGES.values()})
    wide = f.groupBy("release", "row_id").pivot("key", keys).agg(F.first("message"))
    out = loaded.select("release", "row_id").join(wide, ["release", "row_id"], "left")
    return out.fillna("", subset=keys)


def joined_codes(checked: DataFrame, checks: DataFrame) -> DataFrame:
    """findings, errors and warning as ';'-joined text per manifest row."""
    man = F.array_compact(F.array(*[F.when(F.col(flag(col)), F.lit(code)) for code, col, _ in R.MANIFEST_RULES]))
    j = checked.join(checks.select("release", "row_id", "errors", "warning"), ["release", "row_id"], "left")
    return j.withColumns({
        "findings": F.array_join(man, ";"),
        "errors": F.coalesce(F.array_join(F.col("errors"), ";"), F.lit("")),
        "warning": F.coalesce(F.col("warning"), F.lit("")),
    })
