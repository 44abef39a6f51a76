"""Text quality without hand-made labels.

Simple overlapping heuristics vote good, bad or nothing on every document.
Expectation-maximisation finds how far each can be trusted from how they agree,
and the resulting probabilities train a linear scorer on hashed words and word
shapes, which also judges texts that no heuristic speaks for.
"""

from __future__ import annotations

import re
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.llm.common import stored
from boundqa.session import ship_package

BUCKETS = 1 << 16
BAD, SILENT, GOOD = 0, 1, 2
_LETTERS = re.compile(rb"[A-Za-z\x80-\xff]")
#: A word of running text: letters, small but for the first, with the punctuation around it.
_PROSE = re.compile(rb"(?<!\S)[\"'(]*[A-Za-z\x80-\xff][a-z\x80-\xff'-]*[.,;:!?\"')]*(?!\S)")
_UPPER = bytes(range(65, 91))
_PLAIN = bytes(c for c in range(256) if c >= 128 or chr(c).isalnum() or chr(c) in " \t\r\n\v\f.,;:'\"!?()-@/")
_SHAPES = bytes(65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c >= 128 else 48 if 48 <= c <= 57 else c for c in range(256))


def votes(text: bytes) -> list[int]:
    """One vote for each heuristic; texts without words get bad votes only.

    Most heuristics look for one defect and are silent without it.  The last
    two also know what good text looks like.
    """
    words = text.split()
    n = len(words)
    if not n:
        return [BAD] * 8
    chars = sum(map(len, words))
    lines = [line.rstrip() for line in text.split(b"\n") if line.strip()]
    ended = sum(line[-1:] in b".!?:\"'" for line in lines) / len(lines)
    prose = sum(1 for _ in _PROSE.finditer(text)) / n
    defects = [
        sum(map(eq, words, words[1:])) / n > 0.1,  # the same word again and again
        len(text.translate(None, _PLAIN)) / chars > 0.05,  # symbols
        (len(text) - len(text.translate(None, _UPPER))) / chars > 0.3,  # capitals
        sum(not _LETTERS.search(w) for w in words) / n > 0.2,  # numbers and separators for words
        not 2 < chars / n < 12,  # very short or long words
        n >= 20 and len(set(words)) < 0.2 * min(n, 200),  # few different words
    ]
    return [BAD if defect else SILENT for defect in defects] + [
        GOOD if ended >= 0.6 else BAD if ended < 0.2 else SILENT,
        GOOD if prose >= 0.9 else BAD if prose < 0.7 else SILENT]


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How likely each vote pattern is a good document, by expectation-maximisation.

    For good and for bad documents apart, each heuristic has its own chance to
    vote good, bad or not at all.  At the start, documents with mostly good
    votes or silence count as good and any bad vote counts against them, which
    fixes what the two classes mean.
    """
    bad_votes = (patterns == BAD).sum(axis=1)
    good = np.where(bad_votes == 0, 0.9, 0.3 / (1 + bad_votes))
    for _ in range(rounds):
        log_odds = np.full(len(counts), np.log((counts @ good + 1) / (counts @ (1 - good) + 1)))
        for labeller in range(patterns.shape[1]):
            for vote in (BAD, SILENT, GOOD):
                here = patterns[:, labeller] == vote
                yes = ((counts * good)[here].sum() + 1) / (counts @ good + 3)
                no = ((counts * (1 - good))[here].sum() + 1) / (counts @ (1 - good) + 3)
                log_odds[here] += np.log(yes / no)
        now = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(now - good).max() < 1e-6:
            break
        good = now
    return good


def hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers and weights (unit length) of a text's word shapes, repetitions and words."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    shapes = text.translate(_SHAPES).split()
    hashed = {shape: xxhash.xxh3_64_intdigest(re.sub(rb"(.)\1+", rb"\1\1", shape), 1) % BUCKETS for shape in set(shapes)}
    again = xxhash.xxh3_64_intdigest(b"again", 2) % BUCKETS
    digest = xxhash.xxh3_64_intdigest
    buckets = np.fromiter([*map(hashed.get, shapes), *(digest(w) % BUCKETS for w in words),
                           *[again] * sum(map(eq, words, words[1:]))], np.int64)
    index, count = np.unique(buckets, return_counts=True)
    weight = np.sqrt(count / len(words))
    return index, weight / np.linalg.norm(weight)


def fit_scorer(examples: list[tuple[np.ndarray, np.ndarray, float]], passes: int = 8) -> np.ndarray:
    """Linear weights for probabilistic labels, by adaptive gradient steps; the last weight is the constant."""
    weights, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-3)
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            index, value, good = examples[i]
            z = weights[index] @ value + weights[-1]
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - good
            seen[index] += (error * value) ** 2
            seen[-1] += error * error
            weights[index] -= 0.3 * error * value / np.sqrt(seen[index])
            weights[-1] -= 0.3 * error / np.sqrt(seen[-1])
    return weights


def fit_quality(docs: DataFrame, sample_rows: int = 10_000, longest: int = 100_000) -> np.ndarray:
    """Fit the scorer on ``docs`` (text, ...).

    Every document's votes count in the estimate of the heuristics.  The
    scorer is trained on at most ``sample_rows`` documents of at most
    ``longest`` bytes, those whose rows have the lowest hashes.  Copies under
    other ids have other hashes, so no much-copied text fills the sample.
    """
    @F.arrow_udf("array<int>")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array([votes(t.as_py() or b"") for t in texts], pa.list_(pa.int32()))

    @F.arrow_udf("struct<index:array<int>,value:array<float>>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = [hashed_features(t.as_py() or b"") for t in texts]
        return pa.StructArray.from_arrays([pa.array([i.astype("i4") for i, _ in found], pa.list_(pa.int32())),
                                           pa.array([v.astype("f4") for _, v in found], pa.list_(pa.float32()))], ["index", "value"])

    ship_package(docs.sparkSession)
    text = F.col("text").cast("binary")
    voted = stored(docs.select(vote(text).alias("votes")).groupBy("votes").agg(F.count("*").alias("n")), "votes")
    patterns = voted.collect()  # at most 3 to the power of the number of heuristics
    if not patterns:
        return np.zeros(BUCKETS + 1)
    good = fit_labellers(np.array([r["votes"] for r in patterns]), np.array([r["n"] for r in patterns], float))
    of = {tuple(r["votes"]): float(p) for r, p in zip(patterns, good)}
    hashable = [name for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    fitting = docs.where(F.octet_length("text") <= longest).withColumn("_draw", F.xxhash64(*hashable))
    # A limit on the hash that half as many rows again should pass leaves few texts to sort.
    share = min(1.0, 1.5 * sample_rows / max(1, fitting.count()))
    drawn = (fitting.where(F.col("_draw") <= int((share - 0.5) * 2 ** 64) if share < 1 else F.lit(True))
             .orderBy("_draw").limit(sample_rows).select(F.col("text").cast("binary").alias("text")))
    sample = drawn.select(vote(F.col("text")).alias("votes"), hashes(F.col("text")).alias("f")).collect()
    return fit_scorer([(np.array(r["f"]["index"], np.int64), np.array(r["f"]["value"]), of[tuple(r["votes"])])
                       for r in sample if r["f"]["index"]])


def score_quality(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """``docs`` (text, ...) with the columns score (0 to 1, higher is better) and keep.

    Whole texts are scored, each row on its own; null texts and texts without
    words score 0.  Columns named score or keep are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # 256 KB at any corpus size

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known, scores = shared.value, []
        for text in texts:
            index, value = hashed_features(text.as_py() or b"")
            z = float(known[index] @ value + known[-1])
            scores.append(float(1 / (1 + np.exp(-np.clip(z, -30, 30)))) if len(index) else 0.0)
        return pa.array(scores, pa.float64())

    return docs.withColumn("score", score(F.col("text").cast("binary"))).withColumn("keep", F.col("score") >= threshold)
