"""Which units a point lies in, exactly, with borders counted as inside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.operators import geometry as GV
from boundqa.session import materialize, ship_package


def units_at(points: DataFrame, units: DataFrame) -> DataFrame:
    """``points`` (x, y, ...) with the columns of each of the ``units`` (geometry, ...) that contains them, but not its geometry.

    Units have valid geometry.  A point in several units gives several rows, one
    in none a single row with nulls, as does one without finite coordinates.
    Points meet only units whose box holds them, found in grids as coarse as the
    boxes are large, and then only the edges near their height.
    """
    ship_package(points.sparkSession)
    places = materialize(points.select(F.struct(*points.columns).alias("point"), "x", "y", F.monotonically_increasing_id().alias("id")))
    known = materialize(units.withColumn("fid", F.monotonically_increasing_id()))
    edges = materialize(GV.edge_rows(GV.ring_rows(known)).select("fid", "ax", "ay", "bx", "by"))
    boxes = edges.groupBy("fid").agg(*[f(g(f"a{c}", f"b{c}")).alias(f"{n}{c}") for c in "xy" for n, f, g in (
        ("min", F.min, F.least), ("max", F.max, F.greatest))])
    boxes = materialize(boxes.withColumn("level", GV.level_of(F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny")))))
    levels = [r["level"] for r in boxes.select("level").distinct().collect()]  # one for each power of four
    cells = boxes.withColumn("cx", F.explode(GV.cells_of(F.col("minx"), F.col("maxx"), F.col("level")))).withColumn(
        "cy", F.explode(GV.cells_of(F.col("miny"), F.col("maxy"), F.col("level"))))
    finite = (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    asked = places.where(finite).select("id", "x", "y", F.explode(F.array(*[F.lit(v) for v in levels]).cast("array<int>")).alias("level"))
    near = asked.withColumn("cx", GV.cell_of(F.col("x"), F.col("level"))).withColumn("cy", GV.cell_of(F.col("y"), F.col("level"))).join(
        cells, ["level", "cx", "cy"]).where("x between minx and maxx and y between miny and maxy").select("id", "fid", "x", "y")

    lines = GV.in_rows(edges.withColumn("low", F.least("ay", "by")).withColumn("high", F.greatest("ay", "by")), "low", "high")
    met = GV.probe_rows(near, "y", lines).join(lines, ["fid", "level", "row"]).where(
        "y between low and high and x <= greatest(ax, bx)").withColumn("turn", GV.orient_sign("ax", "ay", "bx", "by", "x", "y"))
    border = (F.col("turn") == 0) & (F.col("x") >= F.least("ax", "bx"))
    up = F.col("by") > F.col("ay")
    crossed = ((F.col("ay") <= F.col("y")) != (F.col("by") <= F.col("y"))) & ((up & (F.col("turn") > 0)) | (~up & (F.col("turn") < 0)))
    inside = met.groupBy("id", "fid").agg(F.bool_or(border).alias("border"), F.count_if(crossed).alias("crossings")).where(
        "border or crossings % 2 = 1").select("id", "fid")
    found = inside.join(known.drop("geometry"), "fid")
    return places.join(found, "id", "left").select("point.*", *[c for c in units.columns if c != "geometry"])
