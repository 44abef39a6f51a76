"""Steps that several corpus operators share: stored intermediate tables, exact positions, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boundqa.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The table is computed once and survives lost executors, and later steps
    read only the columns they need.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def positions(rows: DataFrame, keys: list[str], order: list[str], name: str = "position",
              size: Column | None = None) -> DataFrame:
    """Add each row's exact position (from 0) within its ``keys``, in the given order.

    With ``size``, the position is the sum of the sizes before the row.  Rows
    are dealt out by range, so one key may span many tasks: each task counts
    its own rows and starts from the total of the ranges before it.  ``rows``
    is read twice, so it should be cheap to compute or stored.
    """
    measured = rows.withColumn("_size", F.lit(1) if size is None else size)
    dealt = stored(measured.repartitionByRange(*keys, *order)
                   .withColumn("_range", F.spark_partition_id()), "positions")
    totals = dealt.groupBy(*keys, "_range").agg(F.sum("_size").alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_range").alias("_from"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    same = F.col("_range") == F.col("_from")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_key_{key}"))
    within = (Window.partitionBy(*keys, "_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (dealt.withColumn("_upto", F.sum("_size").over(within))
            .join(starts, same)
            .withColumn(name, (F.col("_start") + F.col("_upto") - F.col("_size")).cast("long"))
            .select(*rows.columns, name))


def components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of the undirected ``edges`` (a, b); root is its smallest node.

    Alternates the large-star and small-star steps until the edges no longer
    change.  Each step is a minimum per node and a join, so a node with very
    many neighbours is aggregated in parts.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        high, low = F.greatest("a", "b"), F.least("a", "b")
        return pairs.where("a != b").select(high.alias("a"), low.alias("b")).distinct()

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = stored(tidy(edges), "edges")
    seen = None
    while (found := mark(now)) != seen and found[0]:
        seen = found
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = stored(tidy(both.join(least, F.col("a") == F.col("n")).where("b > a")
                            .select(F.col("b").alias("a"), F.col("m").alias("b"))), "edges")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(tidy(small.union(lowest.select("a", F.col("m").alias("b")))), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
