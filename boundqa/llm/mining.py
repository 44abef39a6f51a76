"""Hard negatives: for an anchor and one of its positives, other-label vectors that are nearly as similar.

Anchors meet all vectors in blocks.  A first pass finds each anchor's positives,
a second one what each block offers for the window below every positive.  These
pairs are shuffled by anchor and sorted by a packed key of anchor, descending
score and id.  One pass over the sorted rows then opens a window where a positive
allows it, emits the negatives that follow and closes it, so no anchor's pairs
are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boundqa.llm.common import stored
from boundqa.session import ship_package

#: Vectors and anchors that meet in one task, and scores it holds at once.
BLOCK, ANCHORS, SCORES = 65_536, 20_000, 2_000_000
#: Least number of blocks, so that small tables are searched in parallel too.
BLOCKS = 16
#: Whole numbers up to this size are exact as doubles.
EXACT = 2.0 ** 53

PAIRS = "anchor_id long, score long, positive boolean, id long"


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_of(row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best of every row: highest score first, ties by smaller id."""
    order = np.lexsort([ids, -score, row])
    return order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]


def top_pairs(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` best allowed scores of each row, all ties of the last one considered."""
    masked = np.where(allowed, scores, -np.inf)
    if masked.shape[1] > k:
        least = np.partition(masked, masked.shape[1] - k, axis=1)[:, masked.shape[1] - k]
        allowed = allowed & (masked >= least[:, None])
    row, at = np.nonzero(allowed)
    best = best_of(row, scores[row, at], ids[at], k)
    return row[best], at[best]


def open_windows(rows: Iterator[tuple], positives: int, negatives: int, low: int, high: int) -> Iterator[tuple]:
    """(anchor, positive, rank, negative, positive score, negative score) from pairs in key order.

    A window holds the negatives with ``low`` to ``high`` percent of its
    positive's score.  Positives come before negatives of the same score.
    """
    current, seen, windows = None, 0, []
    for anchor, score, positive, other in rows:
        if anchor != current:
            current, seen, windows = anchor, 0, []
        if positive:
            if seen < positives and score >= 0:  # below zero the window's ends are the wrong way round
                windows.append([other, score, 0])
            seen += 1
            continue
        for window in windows:
            if low * window[1] <= 100 * score <= high * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], other, window[1], score
        windows = [w for w in windows if w[2] < negatives and 100 * score >= low * w[1]]


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    ``vectors`` and ``anchors`` are (id, vector, label).  Components are rounded
    down to whole ``scale``-ths, so scores are exact inner products and ties are
    real; ties go to the smaller id.  An anchor's positives are the best
    ``positives`` vectors of its label with another id.  A positive's negatives
    are the best ``negatives`` of other labels that score ``low`` to ``high``
    percent of it.  Rows with a null id, label or vector or any component that
    is null or not finite take no part, nor do vectors whose length is not the
    most common one, empty ones, and those so long that scores would not be exact
    as doubles.  Repeated vectors count each, repeated anchors once.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(rows: DataFrame) -> DataFrame:
        key, vector, label = (F.col(c) for c in rows.columns)
        finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        whole = rows.where(key.isNotNull() & label.isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0)).select(
            key.cast("long").alias("id"), label.cast("long").alias("label"),
            F.transform(vector, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector"))
        square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
        return whole.where(square * max(100, high) < EXACT)

    rows = usable(vectors)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    width, blocks = sizes["size"], max(BLOCKS, -(-sizes["n"] // BLOCK))
    asked = stored(usable(anchors).where(F.size("vector") == width).dropDuplicates(["id"]), "anchors")
    lanes = max(1, -(-asked.count() // ANCHORS))
    # A random block, fixed by writing it, splits rows of one id too.
    dealt = stored(rows.where(F.size("vector") == width).withColumn("block", F.floor(F.rand(5) * blocks).cast("int")), "vectors")
    here = dealt.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))

    def met(side: DataFrame, look) -> DataFrame:
        there = side.withColumn("lane", F.pmod(F.xxhash64("id"), F.lit(lanes)).cast("int")).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return here.groupBy("block", "lane").cogroup(there.groupBy("block", "lane")).applyInArrow(look, PAIRS)

    def scored(pick):
        """A task's step: ``pick`` chooses (row, column) pairs from the scores of some anchors with a block."""
        def look(found: pa.Table, wanted: pa.Table) -> pa.Table:
            parts = [(np.zeros(0, np.int64),) * 3]
            if len(found) and len(wanted):
                ids, labels, x = found["id"].to_numpy(), found["label"].to_numpy(), matrix(found["vector"])
                many = max(1, SCORES // len(ids))
                for i in range(0, len(wanted), many):
                    some = wanted.slice(i, many)
                    own, scores = some["id"].to_numpy(), matrix(some["vector"]) @ x.T
                    same = some["label"].to_numpy()[:, None] == labels
                    row, at = pick(some, scores, same, own[:, None] == ids, ids)
                    parts.append((own[row], scores[row, at].astype(np.int64), ids[at]))
            anchor, score, other = map(np.concatenate, zip(*parts))
            return pa.table({"anchor_id": anchor, "score": score, "positive": np.full(len(anchor), pick is near), "id": other})
        return look

    def near(some, scores, same, own, ids):
        return top_pairs(scores, same & ~own, ids, positives)

    def below(some, scores, same, own, ids):
        """What a block offers to the windows of all positives; a pair that several want comes once."""
        found = [np.zeros((0, 2), np.int64)]
        wanted = some["windows"].to_pylist()
        for k in range(positives):
            score = np.array([w[k] if k < len(w) else -1 for w in wanted], float)[:, None]
            inside = ~same & (score >= 0) & (100 * scores >= low * score) & (100 * scores <= high * score)
            found.append(np.column_stack(top_pairs(scores, inside, ids, negatives)))
        return np.unique(np.concatenate(found), axis=0).T

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = stored(met(asked, scored(near)).withColumn("place", F.row_number().over(best)).where(
        F.col("place") <= positives).drop("place"), "positives")
    windows = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("windows"))
    pairs = chosen.unionByName(met(asked.join(windows, "id"), scored(below)))

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (row for batch in batches for row in zip(*(batch["key"].field(i).to_pylist() for i in range(4))))
        found = open_windows(((a, -s, not after, i) for a, s, after, i in keys), positives, negatives, low, high)
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        while some := [row for _, row in zip(range(10_000), found)]:
            arrays = [pa.array(column, pa.int32() if name == "rank" else pa.int64()) for name, column in zip(names, zip(*some))]
            yield pa.RecordBatch.from_arrays(arrays, names)

    key = F.struct("anchor_id", (-F.col("score")).alias("down"), (~F.col("positive")).alias("after"), "id").alias("key")
    ordered = pairs.repartition("anchor_id").select(key).sortWithinPartitions("key")
    return ordered.mapInArrow(mine, "anchor_id long, positive_id long, rank int, negative_id long, "
                                    "positive_score long, negative_score long")
