"""Versioned Parquet tables for stream state, committed by Spark's ``_SUCCESS`` file.

A version is written to ``<base>/v=<version>/try=<id>``.  A try counts once
its ``_SUCCESS`` file exists; a try interrupted part way is simply never read.
Writing a version that already has a committed try does nothing, so a
micro-batch replayed after a restart changes nothing.  Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _committed_try(spark: SparkSession, version_dir: str) -> str | None:
    fs, root = _fs(spark, version_dir)
    if not fs.exists(root):
        return None
    Path = spark._jvm.org.apache.hadoop.fs.Path
    tries = sorted(s.getPath().toString() for s in fs.listStatus(root)
                   if s.isDirectory() and fs.exists(Path(s.getPath(), "_SUCCESS")))
    return tries[0] if tries else None


def version_dir(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v={version:012d}"


def committed_versions(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """(version, path of its committed try) in version order."""
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return []
    out = []
    for s in fs.listStatus(root):
        name = s.getPath().getName()
        if s.isDirectory() and name.startswith("v="):
            path = _committed_try(spark, s.getPath().toString())
            if path:
                out.append((int(name[2:]), path))
    return sorted(out)


def current(spark: SparkSession, base: str, schema: str, key: str, before: int | None = None) -> DataFrame:
    """The newest row of each ``key`` over all committed versions (older than ``before`` if given).

    A version therefore holds only the rows that it adds or changes.
    """
    paths = [path for version, path in committed_versions(spark, base) if before is None or version < before]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    if len(paths) < 2:
        return rows
    version = F.regexp_extract(F.col("_metadata.file_path"), "/v=([0-9]+)/try=", 1)
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in rows.columns if c != key]), version).alias("row"))
    return newest.select(key, "row.*").select(*rows.columns)


def commit(df: DataFrame, base: str, version: int, by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` as ``version``, in folders ``by`` columns, unless that version is already committed; True if written."""
    spark = df.sparkSession
    target = version_dir(base, version)
    if _committed_try(spark, target):
        return False
    df.write.mode("errorifexists").partitionBy(*by).parquet(f"{target}/try={uuid.uuid4().hex}")
    return True


def is_committed(spark: SparkSession, base: str, version: int) -> bool:
    return _committed_try(spark, version_dir(base, version)) is not None
