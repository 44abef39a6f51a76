"""Geometry jobs: validity, self-intersections, interior connectivity, repair and status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boundqa.operators import geometry as GV
from boundqa.operators import repair as GR
from boundqa.plans.archives import decoded
from boundqa.session import materialize, new_output_dir
from boundqa.sources import archives as A

_FEATURE = ["release", "rel_path", "feature_idx"]

# Up to so many features are looked up by sending their keys to all tasks, some tens of MB.
_FEW = 1 << 18


def feature_table(spark: SparkSession, root: str, only_named: bool = False) -> DataFrame:
    return A.features(decoded(spark, root, only_named))


def validity_of(features: DataFrame) -> DataFrame:
    """Feature keys with is_valid and reason, for features that already carry ``fid``."""
    v = GV.validity(features)
    return features.select(*_FEATURE, "fid").join(v, "fid").select(*_FEATURE, "is_valid", "reason")


def geometry_validity(spark: SparkSession, root: str) -> DataFrame:
    """OGC validity of every decoded feature, with the first violated rule as reason."""
    return validity_of(feature_table(spark, root))


def self_intersections(spark: SparkSession, root: str) -> DataFrame:
    f = feature_table(spark, root)
    out = GV.self_intersections(f)
    return f.select(*_FEATURE, "fid").join(out, "fid").select(*_FEATURE, "bad_pairs", "ring_crossings")


def interior_connectivity(spark: SparkSession, root: str) -> DataFrame:
    f = feature_table(spark, root)
    out = GV.interior_connectivity(f)
    return f.select(*_FEATURE, "fid").join(out, "fid").select(*_FEATURE, "part_idx", "touches", "connected")


def chosen_features(features: DataFrame, keys: DataFrame) -> DataFrame:
    """The features that ``keys`` (release, rel_path, feature_idx) name; where these are few, no geometry moves between tasks."""
    few = keys.limit(_FEW + 1).count() <= _FEW
    return features.join(F.broadcast(keys) if few else keys, _FEATURE, "left_semi")


def repaired_of(features: DataFrame, validity: DataFrame) -> DataFrame:
    """Repairs of the invalid features, each checked again for validity.

    ``validity`` holds (release, rel_path, feature_idx, is_valid, reason) for
    the same features; only rows with is_valid false are repaired.
    """
    invalid = chosen_features(features, validity.filter(F.col("is_valid") == F.lit(False)).select(*_FEATURE))
    fixed = materialize(GR.repair(invalid))
    again = GV.validity(fixed)
    return (
        invalid.select(*_FEATURE, "fid").join(fixed, "fid").join(again, "fid")
        .select(*_FEATURE, "geometry", "area", F.col("is_valid").alias("repaired_valid"))
    )


def geometry_repair(spark: SparkSession, root: str) -> DataFrame:
    """Winding-rule repair of every invalid feature, its area and whether it is now valid."""
    f = feature_table(spark, root)
    return repaired_of(f, materialize(validity_of(f)))


def status_of(validity: DataFrame, repaired: DataFrame) -> DataFrame:
    """valid, fixable, unfixable or unreadable for every feature row, with the repaired geometry of those that have one."""
    r = repaired.select(*_FEATURE, "repaired_valid", F.col("geometry").alias("repaired_geometry"))
    status = (
        F.when(F.col("is_valid").isNull(), "unreadable")
        .when(F.col("is_valid"), "valid")
        .when(F.coalesce(F.col("repaired_valid"), F.lit(False)), "fixable")
        .otherwise("unfixable")
    )
    return validity.join(r, _FEATURE, "left").select(*_FEATURE, status.alias("status"), "repaired_geometry")


def status_of_features(features: DataFrame) -> DataFrame:
    v = materialize(validity_of(features))
    return materialize(status_of(v, repaired_of(features, v)))


def feature_status(spark: SparkSession, root: str) -> DataFrame:
    return status_of_features(feature_table(spark, root)).select(*_FEATURE, "status")


def _export_geometry() -> Column:
    return F.when(F.col("status") == "fixable", F.col("repaired_geometry")).when(F.col("status") != "unreadable", F.col("geometry"))


def export_of(features: DataFrame, status: DataFrame) -> DataFrame:
    """Features with their status; fixable ones with their repaired geometry, unreadable ones with none.

    ``status`` has a row for every feature.  Where few of them aren't valid, no geometry of the others moves between tasks.
    """
    f, changed = features.select(*_FEATURE, "geometry"), status.where("status != 'valid'")
    if changed.limit(_FEW + 1).count() > _FEW:
        return f.join(status, _FEATURE).select(*_FEATURE, "status", _export_geometry().alias("geometry"))
    keys = F.broadcast(changed.select(*_FEATURE))
    altered = f.join(keys, _FEATURE, "left_semi").join(changed, _FEATURE)
    return f.join(keys, _FEATURE, "left_anti").select(*_FEATURE, F.lit("valid").alias("status"), "geometry").unionByName(
        altered.select(*_FEATURE, "status", _export_geometry().alias("geometry")))


def corrected_features(spark: SparkSession, root: str) -> DataFrame:
    f = feature_table(spark, root)
    return export_of(f, status_of_features(f))


def export_in_order(features: DataFrame, status: DataFrame) -> DataFrame:
    """``export_of``, dealt out in key order.

    Features and their status are brought together by that deal, so geometry moves between tasks only once.
    """
    both = features.select(*_FEATURE, "geometry").unionByName(status, allowMissingColumns=True).repartitionByRange(*_FEATURE)
    columns = [F.first(c, ignorenulls=True).alias(c) for c in ("geometry", "status", "repaired_geometry")]
    return both.groupBy(*_FEATURE).agg(*columns).select(*_FEATURE, "status", _export_geometry().alias("geometry"))


def write_repaired_features(features: DataFrame, path: str) -> str:
    """Write the corrected feature table, dealt out in key order, as Parquet partitioned by release, to a new ``path``; returns it.

    A large release is written by several tasks.
    """
    features.write.partitionBy("release").parquet(path)
    return path


def repaired_features_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The corrected feature table: valid as decoded, fixable replaced by its repair, all labelled.

    The table is written under ``path`` (by default a new folder in the
    checkpoint directory), partitioned by release, and read back.
    """
    target = path or new_output_dir(spark, "repaired-features")
    f = feature_table(spark, root)
    write_repaired_features(export_in_order(f, status_of_features(f)), target)
    schema = (f"rel_path string, feature_idx int, status string, geometry {A.GEOMETRY_TYPE}, release string")
    return spark.read.schema(schema).parquet(target).select(*_FEATURE, "status", "geometry")
