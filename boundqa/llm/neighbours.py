"""Approximate nearest neighbours by largest inner product.

Vectors are projected to a few dimensions with Gaussian (2-stable) weights and
indexed by a kd-tree.  A query takes its neighbours in the order of projected
distance and verifies them on the original vectors.  It stops when a chi-square
test says that a vector still unseen is unlikely to be nearer than those found.
"""

from __future__ import annotations

from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boundqa.llm.common import stored
from boundqa.session import ship_package

#: Vectors in a piece of a cell that one task searches at once, and queries that meet them there.
PIECE, QUERIES = 65_536, 20_000
#: Least number of cells, so that small tables are searched in parallel too.
CELLS = 16
#: Vectors verified before the first stopping test; each later round verifies four times as many.
STEP = 256
#: Scores of (query, vector) that a task holds at once.
SCORES = 2_000_000


def chi_square_bound(certainty: float, dims: int) -> float:
    """The value that a chi-square variable with an even number of ``dims`` stays below with this certainty."""
    low, high = 0.0, 1_000.0
    for _ in range(60):
        x = (low + high) / 2
        term = total = 1.0
        for i in range(1, dims // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if 1 - exp(-x / 2) * total < certainty else (low, x)
    return high


class Projection:
    """Projected coordinates in which Euclidean distance follows the inner product, and the kd-tree over them.

    Vectors get one more coordinate that makes all of them as long as the
    longest; queries get zero there.
    """

    def __init__(self, sample: np.ndarray, longest: float, dims: int, depth: int):
        self.longest = longest
        self.weights = np.random.default_rng(11).standard_normal((sample.shape[1] + 1, dims))
        self.splits = []
        cells, points = np.zeros(len(sample), np.int64), self.vectors(sample)
        for level in range(depth):
            axis, value = np.zeros(1 << level, np.int64), np.zeros(1 << level)
            for cell in range(1 << level):
                inside = points[cells == cell]
                if len(inside):
                    axis[cell] = np.ptp(inside, axis=0).argmax()
                    value[cell] = np.median(inside[:, axis[cell]])
            self.splits.append((axis, value))
            cells = self._down(points, cells, level)

    def _down(self, points: np.ndarray, cells: np.ndarray, level: int) -> np.ndarray:
        axis, value = self.splits[level]
        return 2 * cells + (points[np.arange(len(points)), axis[cells]] > value[cells])

    def vectors(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest - (x * x).sum(axis=1), 0))
        return np.column_stack([x, rest]) @ self.weights

    def queries(self, q: np.ndarray) -> np.ndarray:
        return q @ self.weights[:-1]

    def cells(self, points: np.ndarray) -> np.ndarray:
        cells = np.zeros(len(points), np.int64)
        for level in range(len(self.splits)):
            cells = self._down(points, cells, level)
        return cells


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search(ids: np.ndarray, x: np.ndarray, points: np.ndarray, query_ids: np.ndarray, q: np.ndarray, ends: np.ndarray,
           bounds: np.ndarray, longest: float, reach: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query_id, vec_id, score): the best ``k`` of ``x`` for each query that may be among its best of all.

    ``points`` and ``ends`` are the projected vectors and queries, ``bounds``
    the squared distances of each query's kth neighbour so far, infinite where
    there is none yet.  Such a query verifies its neighbours in the order of
    projected distance until the next one is out of ``reach``.
    """
    near = (points * points).sum(axis=1) + (ends * ends).sum(axis=1)[:, None] - 2 * (ends @ points.T)
    scores = q @ x.T
    scores[query_ids[:, None] == ids] = -np.inf
    lengths, bounds = longest + (q * q).sum(axis=1), bounds.copy()
    new, size = np.isinf(bounds), max(STEP, k)
    unsure = np.flatnonzero(new)
    while len(unsure) and len(ids) > k:
        size = min(size, len(ids))
        first = np.argpartition(near[unsure], size - 1, axis=1)[:, :size]
        kth = np.partition(np.take_along_axis(scores[unsure], first, axis=1), size - k, axis=1)[:, size - k]
        bounds[unsure] = np.maximum(lengths[unsure] - 2 * kth, 0)
        last = near[unsure, first[:, -1]]
        unsure = unsure[(last <= reach * bounds[unsure] + 1e-9) & (size < len(ids))]
        size *= 4
    least = (lengths - bounds) / 2 - 1e-9
    within = new[:, None] | (near <= reach * bounds[:, None] + 1e-9)
    row, at = np.nonzero(within & (scores >= least[:, None]) & (scores > -np.inf))
    # Row sums, unlike a matrix product, give equal vectors equal scores.
    exact = np.concatenate([np.zeros(0)] + [(x[at[i:i + STEP * k]] * q[row[i:i + STEP * k]]).sum(axis=1)
                                            for i in range(0, len(at), STEP * k)])
    order = np.lexsort([ids[at], -exact, row])
    row, at, exact = row[order], at[order], exact[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[best]], ids[at[best]], exact[best]


def usable(vectors: DataFrame, name: str) -> DataFrame:
    """(``name``, vector): the rows of (id, vector) whose vector is neither null, empty nor zero and wholly finite."""
    key, vector = vectors.columns
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col(key).alias(name), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col(name).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda v: v != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, dims: int = 8, certainty: float = 0.97,
            sample_rows: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` vectors of largest inner product.

    ``vectors`` and ``queries`` are (id, vector).  A vector with the query's own
    id is no candidate.  Ties go to the smaller vec_id.  Vectors that are null,
    empty, zero or not wholly finite take no part, nor do those whose length
    is not the most common one.  Repeated rows are candidates each.  The
    kd-tree's splits come from at most ``sample_rows`` vectors, drawn by a hash
    of the id; every vector is indexed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(usable(vectors, "vec_id").withColumn("size", F.size("vector")), "vectors")
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = rows.groupBy("size").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return empty
    width, n = sizes["size"], sizes["n"]
    rows = rows.where(F.col("size") == width)
    asked = usable(queries, "query_id").where(F.size("vector") == width)
    squared = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    longest = rows.agg(F.max(squared)).first()[0]
    sample = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("vector").collect()])
    depth = int(min(np.ceil(np.log2(max(CELLS, n / PIECE * 2))), np.log2(max(1, len(sample) / 32))))
    index = spark.sparkContext.broadcast(Projection(sample, longest, dims, depth))  # at most sample_rows / 16 splits
    reach = chi_square_bound(certainty, dims)

    def place(batches):
        for batch in batches:
            points = index.value.vectors(matrix(batch["vector"]))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "vector": batch["vector"], "cell": index.value.cells(points).astype("i4"),
                "point": pa.array(list(points), pa.list_(pa.float64()))})

    placed = stored(rows.select("vec_id", "vector").mapInArrow(
        place, "vec_id long, vector array<double>, cell int, point array<double>"), "cells")
    corners = [f(F.get("point", F.lit(i))) for f in (F.min, F.max) for i in range(dims)]
    boxes = placed.groupBy("cell").agg(F.count("*").alias("n"), F.array(*corners).alias("box")).orderBy("cell").collect()
    cells = np.array([b["cell"] for b in boxes])
    pieces = np.array([-(-b["n"] // PIECE) for b in boxes])
    box = np.array([b["box"] for b in boxes])
    of_cell = F.create_map(*[F.lit(int(v)) for pair in zip(cells, pieces) for v in pair])
    shelved = stored(placed.select("vec_id", "vector", "cell", F.pmod(
        F.xxhash64("vec_id"), F.element_at(of_cell, F.col("cell"))).cast("int").alias("piece")), "pieces")
    asked = stored(asked, "queries")
    turns = max(1, -(-asked.count() // QUERIES))

    def route(everywhere: bool):
        def to_cells(batches):
            for batch in batches:
                if not len(batch):
                    continue
                points = index.value.queries(matrix(batch["vector"]))
                gap = np.maximum(np.maximum(box[None, :, :dims] - points[:, None], points[:, None] - box[None, :, dims:]), 0)
                away = (gap * gap).sum(axis=2)
                if everywhere:
                    bound = batch["bound"].to_numpy(zero_copy_only=False)
                    row, at = np.nonzero(away <= reach * bound[:, None] + 1e-9)
                    again = pieces[at]
                    piece = np.concatenate([np.arange(p) for p in again]) if len(again) else again
                    row, at = np.repeat(row, again), np.repeat(at, again)
                    home = batch["home"].to_numpy()
                    other = (cells[at] != home[row]) | (piece != 0)
                    row, at, piece = row[other], at[other], piece[other]
                else:
                    row, at = np.arange(len(batch)), away.argmin(axis=1)
                    piece, bound = np.zeros(len(row), int), np.full(len(row), np.inf)
                yield pa.RecordBatch.from_pydict({
                    "query_id": batch["query_id"].take(pa.array(row)), "vector": batch["vector"].take(pa.array(row)),
                    "bound": bound[row], "cell": cells[at].astype("i4"), "piece": piece.astype("i4")})
        return to_cells

    def look(found: pa.Table, wanted: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(found) and len(wanted):
            ids, x = found["vec_id"].to_numpy(), matrix(found["vector"])
            query_ids, q, bounds = wanted["query_id"].to_numpy(), matrix(wanted["vector"]), wanted["bound"].to_numpy()
            points, ends = index.value.vectors(x), index.value.queries(q)
            many = max(1, SCORES // len(ids))
            for i in range(0, len(q), many):
                some = slice(i, i + many)
                parts.append(search(ids, x, points, query_ids[some], q[some], ends[some], bounds[some], longest, reach, k))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*parts)))))

    def searched(routed: DataFrame) -> DataFrame:
        here = shelved.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
        there = routed.withColumn("turn", F.pmod(F.xxhash64("query_id"), F.lit(turns)).cast("int"))
        return here.groupBy("cell", "piece", "turn").cogroup(there.groupBy("cell", "piece", "turn")).applyInArrow(
            look, "query_id long, vec_id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    # A first look at the nearest cell bounds how far each query has to look in the others.
    target = "query_id long, vector array<double>, bound double, cell int, piece int"
    homes = stored(asked.mapInArrow(route(False), target), "homes")
    near_home = stored(searched(homes), "found")
    kth = ranked(near_home).where(F.col("rank") == k).select("query_id", "score")
    farthest = F.greatest(longest + squared - 2 * F.col("score"), F.lit(0.0))
    bounds = homes.drop("bound").join(kth, "query_id", "left").select(
        "query_id", "vector", F.coalesce(farthest, F.lit(float("inf"))).alias("bound"), F.col("cell").alias("home"))
    return ranked(near_home.union(searched(bounds.mapInArrow(route(True), target)))).select("query_id", "rank", "vec_id", "score")
