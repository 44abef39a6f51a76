"""Declared schemas of the input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "countries": "name string, m49 int, alpha3 string",
    "manifests": (
        "release string, workbook string, sheet_row bigint, file_name string, "
        "boundary_level string, source_1 string, source_2 string, license string, "
        "license_detail string, license_url string, source_url string, "
        "boundary_type string, boundary_year string, comments string, loaded_at timestamp"
    ),
    "release_files": (
        "release string, rel_path string, is_dir boolean, size bigint, modified timestamp"
    ),
    "archives": "release string, rel_path string, content binary",
    "url_probes": (
        "url string, probed_at timestamp, status int, location string, error string, elapsed_ms int"
    ),
    "release_requests": (
        "run_id bigint, release string, requested_at timestamp, check_meta boolean, "
        "check_boundary boolean, skip_download boolean"
    ),
    "workbooks": "release string, workbook string, content binary",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under ``root`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
