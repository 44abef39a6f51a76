"""Toxic documents by compression distance.

A window of text that a zstandard dictionary of toxic text compresses better
than one of ordinary text resembles toxic text.  How much and how often a
document's windows do so is turned into a probability by a logistic curve,
calibrated on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boundqa.session import ship_package

#: Words per window.
WINDOW = 8
#: Windows compressed in one call; bounds the memory that a very long text takes.
AT_ONCE = 20_000
ORDINARY_BYTES, TOXIC_BYTES = 16_384, 1_024


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the weights of the calibrated curve and the score from which a text should go.

    Without dictionaries, the score is constant and no text goes.
    """
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]
    threshold: float = 2.0


def windows(text: bytes) -> list[bytes]:
    words = text.lower().split()
    return [b" ".join(words[i:i + WINDOW]) for i in range(0, len(words), WINDOW)]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Matches of under five bytes say nothing about the content, so they are switched off.
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=65_536, dict_size=ORDINARY_BYTES, strategy=zstandard.STRATEGY_FAST, min_match=5,
        hash_log=17, chain_log=17, write_content_size=True, write_checksum=False, write_dict_id=False)
    raw = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=raw, compression_params=settings)


def gains(text: bytes, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Bytes that the toxic dictionary saves over the ordinary one, for each window of the whole text."""
    found = windows(text)
    lengths = []
    for i in range(0, len(found), AT_ONCE):
        some = found[i:i + AT_ONCE]
        packed = [_compressor(d).multi_compress_to_buffer(some) for d in (ordinary, ordinary + b" " + toxic)]
        lengths.append([len(packed[0][j]) - len(packed[1][j]) for j in range(len(some))])
    return np.concatenate(lengths).astype(float) if lengths else np.zeros(0)


def features(gain: np.ndarray) -> np.ndarray:
    """What the curve looks at: a constant, the best windows, and how many windows gain how much."""
    if not len(gain):
        return np.array([1.0, 0, 0, 0, 0, 0, 0])
    top = np.sort(gain)[::-1]
    plus = np.maximum(gain, 0)
    return np.array([1.0, top[0], top[:3].mean(), (gain >= 2).mean(), (gain >= 3).mean(), plus.mean(),
                     np.log1p(np.maximum(gain - 2, 0).sum())])


def telling_words(texts: list[bytes], toxic: list[int]) -> set[bytes]:
    """Words in at least 2 % of the toxic texts that are 20 times as common there as in ordinary ones."""
    seen, n = (Counter(), Counter()), Counter(toxic)
    for text, label in zip(texts, toxic):
        seen[label].update(set(text.lower().split()))
    return {word for word, k in seen[1].items() if k >= max(3, 0.02 * n[1])
            and (k + 0.5) / (n[1] + 1) > 20 * (seen[0][word] + 0.5) / (n[0] + 1)}


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary's content; with too few samples to train on, the end of the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()[150:]
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weighted logistic regression by Newton's method."""
    scale = np.maximum(np.abs(x).max(axis=0), 1e-9)
    x, beta = x / scale, np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * beta
        bend = (x.T * (weight * p * (1 - p))) @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(bend, slope)
        beta = beta + step
        if np.abs(step).max() < 1e-6:
            break
    return beta / scale


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4_000, longest: int = 30_000,
                 most_windows: int = 100_000, false_alarms: float = 0.02) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text, ...) and ``labels`` (doc_id, toxic).

    The model is fitted on at most ``per_class`` documents of each label, drawn
    by a hash of the id; those of more than ``longest`` bytes are left out.  The
    ordinary dictionary is trained on at most ``most_windows`` of their windows,
    spread evenly.  The threshold lets ``false_alarms`` of the ordinary texts
    that calibrate the curve reach it.
    Only the drawn labels are sent to the documents, so no text is shuffled.
    Ordinary words are taken out of the toxic samples before the toxic
    dictionary is trained, and that dictionary extends the ordinary one, so the
    two differ only in what is typical of toxic text.  Without documents of
    both labels, the model gives the share of toxic labels as every score.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    draw = F.xxhash64("doc_id")
    chosen = known.where("toxic = 0").orderBy(draw).limit(per_class).union(
        known.where("toxic = 1").orderBy(draw).limit(per_class)).distinct()
    drawn = [(bytes(r["text"]), r["toxic"]) for r in sorted(
        docs.where(F.octet_length("text") <= longest).select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen), "doc_id").collect(), key=lambda r: (r["toxic"], r["doc_id"]))]
    texts, toxic = [t for t, _ in drawn], [label for _, label in drawn]
    if len(set(toxic)) < 2:
        return ToxicityModel(b"", b"", (counts.get(1, 0) / max(1, sum(counts.values())),))

    # Two of three examples make the dictionaries, the third calibrates.
    learn = [i for i in range(len(texts)) if i % 3] or [0]
    words = telling_words([texts[i] for i in learn], [toxic[i] for i in learn])
    purged = [b" ".join(w for w in texts[i].lower().split() if w in words) for i in learn if toxic[i]]
    common = [w for i in learn if not toxic[i] for w in windows(texts[i])]
    ordinary = _dictionary(ORDINARY_BYTES, common[::-(-len(common) // most_windows) or 1])
    special = _dictionary(TOXIC_BYTES, [p for p in purged if len(p) >= 8])
    rest = [i for i in range(len(texts)) if i % 3 == 0]
    x = np.array([features(gains(texts[i], ordinary, special)) for i in rest])
    y = np.array([toxic[i] for i in rest], float)
    share = counts[1] / (counts[0] + counts[1])
    weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    fitted = fit_logistic(x, y, weight, ridge=0.05)
    clean = np.sort(curve(x[y == 0] @ fitted))
    threshold = float(clean[int(len(clean) * (1 - false_alarms))]) if len(clean) else 0.5
    return ToxicityModel(ordinary, special, tuple(fitted.tolist()), max(threshold, 1e-9))


def curve(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def score_text(text: bytes | None, model: ToxicityModel) -> float:
    if not model.ordinary:
        return model.weights[0]
    return float(curve(features(gains(text or b"", model.ordinary, model.toxic)) @ np.array(model.weights)))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """How likely each whole text is toxic, from 0 to 1.  Null texts count as empty ones."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(t.as_py(), model) for t in texts], pa.float64())

    return score(text.cast("binary"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` (text, ...) with the columns score and predicted (1 from ``threshold`` on).

    Every row is scored on its own, so repeated rows, missing ids and further
    columns make no difference; columns named score or predicted are replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("score", toxicity(F.col("text"), model)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` (text, ...) that score below the model's own threshold, with their columns as they are."""
    ship_package(docs.sparkSession)
    return docs.where(toxicity(F.col("text"), model) < model.threshold)
