"""Hard negatives against brute force, on small made-up vectors with ties, repeats and unusable rows."""
import math
import random

import pytest

from boundqa.llm import mining


def brute(vectors, anchors, positives=5, negatives=10):
    def usable(rows):
        return [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows
                if i is not None and c is not None and v and all(x is not None and math.isfinite(x) for x in v) and len(v) == 4]

    out, rows = [], usable(vectors)
    for anchor, q, label in {i: (i, v, c) for i, v, c in usable(anchors)}.values():
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, c) for i, v, c in rows)
        for ps, positive, _ in [r for r in scored if r[2] == label and r[1] != anchor][:positives]:
            fit = [(i, -s) for s, i, c in scored if c != label and 30 * -ps <= 100 * -s <= 90 * -ps][:negatives]
            out += [(anchor, positive, k + 1, i, -ps, s) for k, (i, s) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("lanes", [20_000, 3])
def test_negatives_match_brute_force(spark, monkeypatch, lanes):
    monkeypatch.setattr(mining, "ANCHORS", lanes)
    rng = random.Random(8)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.5, rng.random()]) for _ in range(4)], rng.randint(0, 3)) for i in range(400)]
    rows += [(500, None, 1), (501, [], 1), (502, [1.0, None, 0.0, 0.0], 1), (503, [float("nan"), 0.0, 0.0, 0.0], 1),
             (504, [0.0] * 4, 1), (505, [0.5, 0.5], 1), (506, [0.5] * 4, None), (None, [0.5] * 4, 2), (507, [1.0] * 4, 9)]
    vectors = spark.createDataFrame(rows + rows[:9], "vec_id long, embedding array<double>, label int")
    anchors = vectors.where("vec_id % 20 = 0 or vec_id > 499")
    asked = [r for r in rows if r[0] is not None and (r[0] % 20 == 0 or r[0] > 499)]
    got = sorted(tuple(r) for r in mining.hard_negatives(vectors, anchors).collect())
    assert got == brute(rows + rows[:9], asked) and len(got) > 500


def test_no_vectors_give_no_rows(spark):
    vectors = spark.createDataFrame([(1, [0.5], 1)], "vec_id long, embedding array<float>, label int")
    assert mining.hard_negatives(vectors.limit(0), vectors).count() == 0
    assert mining.hard_negatives(vectors, vectors).count() == 0
