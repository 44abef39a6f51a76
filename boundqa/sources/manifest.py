"""Loading release manifests, file listings and the country lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.functions.rules import null_missing

MANIFEST_FIELDS = [
    "file_name", "boundary_level", "source_1", "source_2", "license", "license_detail",
    "license_url", "source_url", "boundary_type", "boundary_year", "comments",
]

LOADED_COLUMNS = ["release", "row_id", "workbook"] + MANIFEST_FIELDS


def chosen_workbooks(manifests: DataFrame) -> DataFrame:
    """The workbook each release is checked from: its lowest path in binary order.

    The aggregate combines map-side, so a release with very many rows does not
    land whole in one task.
    """
    return manifests.groupBy("release").agg(
        F.min("workbook").alias("workbook"),
    )


def load_manifest(manifests: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """One row per sheet row of each release's chosen workbook, missing tokens as null.

    Rows that are equal in (release, workbook, sheet_row) are copies of one
    workbook row ingested twice, so they are kept once.
    """
    chosen = chosen_workbooks(manifests)
    cols = [F.col("release"), F.col("sheet_row").alias("row_id"), F.col("workbook")]
    cols += [null_missing(F.col(c)).alias(c) for c in MANIFEST_FIELDS]
    if keep_loaded_at:
        cols.append(F.col("loaded_at"))
    return (
        manifests.join(chosen, ["release", "workbook"], "left_semi")
        .dropDuplicates(["release", "workbook", "sheet_row"])
        .select(*cols)
    )


def release_listing(release_files: DataFrame) -> DataFrame:
    """Distinct (release, rel_path) entries; a repeated listing keeps its known size."""
    return (
        release_files.groupBy("release", "rel_path")
        .agg(F.bool_or("is_dir").alias("is_dir"), F.max("size").alias("size"))
    )


def select_files(release_files: DataFrame, boundaries: bool = True) -> DataFrame:
    """Files a run needs: all files, or only workbooks when boundary checks are off."""
    files = release_files.filter(~F.col("is_dir")).select("release", "rel_path").distinct()
    is_xlsx = F.lower(F.col("rel_path")).endswith(".xlsx")
    if not boundaries:
        files = files.filter(is_xlsx)
    return files.withColumn("workbook", F.col("rel_path").startswith("metadata/") & is_xlsx)


def country_codes(countries: DataFrame) -> DataFrame:
    """Valid three-letter codes exactly as stored, each with its lowest name."""
    return (
        countries.filter(F.col("alpha3").isNotNull())
        .groupBy("alpha3")
        .agg(F.min("name").alias("name"))
    )
