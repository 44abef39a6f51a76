"""Loading manifests from the workbook files themselves."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.functions.rules import null_missing
from boundqa.functions.workbook import first_sheet
from boundqa.session import materialize, ship_package
from boundqa.sources.manifest import LOADED_COLUMNS, MANIFEST_FIELDS, chosen_workbooks

#: Headers that are not the field's name in words.
HEADERS = {"file_name": "Processed File Name", "license_url": "License Source", "source_url": "Link to Source Data"}


def header_of(field: str) -> str:
    return HEADERS.get(field, field.replace("_", " ").title())


def sheet_cells(contents: pa.Array) -> pa.Array:
    """Each workbook's sheet rows as header-to-text maps, or what kept it from being read."""
    cells, errors = [], []
    for content in contents:
        try:
            cells.append([list(row.items()) for row in first_sheet(content.as_py() or b"")])
            errors.append(None)
        except Exception as error:  # damaged bytes can raise almost anything; none of it may stop the job
            cells.append(None)
            errors.append(f"{type(error).__name__}: {error}")
    return pa.StructArray.from_arrays([pa.array(cells, pa.list_(pa.map_(pa.string(), pa.string()))),
                                       pa.array(errors, pa.string())], ["cells", "error"])


def load_workbooks(workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(manifest rows, unreadable workbooks) of each release's first workbook in path order.

    ``workbooks`` is (release, workbook, content).  The rows have the columns of
    ``load_manifest``; row_id counts the sheet's rows below the header, empty ones
    included.  Releases whose chosen workbook can't be read have no rows but
    (release, workbook, error) in the second table.
    """
    ship_package(workbooks.sparkSession)
    cells_of = F.arrow_udf(sheet_cells, "struct<cells:array<map<string,string>>,error:string>")
    chosen = workbooks.join(chosen_workbooks(workbooks), ["release", "workbook"], "left_semi")
    sheets = materialize(chosen.select("release", "workbook", cells_of("content").alias("sheet")))
    rows = sheets.select("release", "workbook", F.posexplode("sheet.cells").alias("row_id", "cells")).select(
        "release", F.col("row_id").cast("long").alias("row_id"), "workbook",
        *[null_missing(F.try_element_at("cells", F.lit(header_of(field)))).alias(field) for field in MANIFEST_FIELDS])
    unreadable = sheets.where("sheet.error is not null").select("release", "workbook", F.col("sheet.error").alias("error"))
    return rows.select(*LOADED_COLUMNS), unreadable
