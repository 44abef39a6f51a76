"""Column expressions shared by the manifest rules.

Every function returns a ``Column`` built from built-in Spark functions, so the
rules run inside whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that spreadsheet readers treat as missing; they become null on load.
# Matching is exact and case-sensitive and nothing is trimmed.
MISSING_TOKENS = ["", "N/A", "NA", "n/a", "nan", "NaN", "NULL", "null", "None", "#N/A", "<NA>"]

# The eight accepted licence names, compared exactly.
ALLOWED_LICENSES = [
    "Public Domain",
    "Open Data Commons Open Database License 1.0",
    "Creative Commons Attribution-ShareAlike 2.0",
    "Creative Commons Attribution-ShareAlike 3.0",
    "Creative Commons Attribution 3.0 IGO",
    "Creative Commons Attribution 4.0 International",
    "Creative Commons Attribution - NonCommercial 4.0 International (CC BY-NC 4.0)",
    "Other",
]

# A file name must have exactly this many characters.
NAME_LENGTH = 12

# Statuses that redirect to the ``location`` of the probe.
REDIRECT_STATUSES = [301, 302, 303, 307, 308]
MAX_REDIRECT_HOPS = 10

# Rule codes of the manifest checks, their result columns and summary categories,
# in report order.  STAGING is in no category.
MANIFEST_RULES = [
    ("NAME_LENGTH", "name_length", "name"),
    ("ISO_UNKNOWN", "iso_unknown", "iso"),
    ("FILE_MISSING", "file_missing", "existence"),
    ("SOURCE_MISSING", "source_missing", "source"),
    ("LICENSE_UNKNOWN", "license_unknown", "licence"),
    ("LICENSE_DETAIL", "license_detail", "licence"),
    ("LICENSE_URL", "license_url", "licence"),
    ("SOURCE_URL", "source_url", "link"),
    ("STAGING", "staging", None),
]

# Codes an archive verdict can hold, in report order.
ARCHIVE_CODES = [
    "ZIP_INVALID", "ZIP_CORRUPT", "CRS_WRONG", "OUT_OF_BOUNDS",
    "GEOMETRY_FIXABLE", "GEOMETRY_UNFIXABLE", "LAYER_CORRUPT",
]


def null_missing(col: Column) -> Column:
    """Null when the value is one of the missing-value tokens, else the value unchanged."""
    return F.when(col.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def expected_path(level: Column, file_name: Column) -> Column:
    """Level with every U+0020 removed, a slash, then the file name; null if either is null."""
    return F.concat(F.replace(level, F.lit(" "), F.lit("")), F.lit("/"), file_name)


def level_key(level: Column) -> Column:
    return F.replace(level, F.lit(" "), F.lit(""))


def name_length_failed(file_name: Column) -> Column:
    return F.coalesce(F.char_length(file_name) != NAME_LENGTH, F.lit(True))


def iso_code(file_name: Column) -> Column:
    """First three characters of the name (the whole name when shorter)."""
    return F.substring(file_name, 1, 3)


def source_missing(source_1: Column, source_2: Column) -> Column:
    return source_1.isNull() & source_2.isNull()


def license_unknown(license_: Column) -> Column:
    return ~F.coalesce(license_.isin(ALLOWED_LICENSES), F.lit(False))


def license_detail_missing(license_: Column, detail: Column) -> Column:
    return license_.eqNullSafe("Other") & F.coalesce(detail == "", F.lit(True))


def url_failed(url: Column, status: Column) -> Column:
    """Missing or empty URL, or a final status that is not exactly 200."""
    return F.coalesce(url == "", F.lit(True)) | ~status.eqNullSafe(200)


def url_host(url: Column) -> Column:
    """Lower-cased host of an http(s) URL, null for anything else."""
    host = F.regexp_extract(url, r"(?i)^https?://([^/?#:]*)", 1)
    return F.when(url.rlike(r"(?i)^https?://"), F.lower(host))


def any_true(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def count_true(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [c.cast("int") for c in cols])
