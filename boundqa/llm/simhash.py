"""Near-duplicate documents by SimHash fingerprints, found with the generalised pigeonhole principle.

Two fingerprints within ``distance`` bits must agree closely in at least one of
several groups of bits.  Correlated bits are put in one group, and each group
gets its own threshold; a dynamic programme picks the thresholds with the least
expected work for this corpus.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.llm.common import components, stored
from boundqa.session import ship_package

BITS = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
#: A bucket with more fingerprints than this is linked through shared midpoints instead of by pairs.
CROWDED = 2 * (BITS + 1)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text over its word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, k = b" ".join(words), min(shingle, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends[k - 1:].tolist())),
                         np.uint64, len(starts))
    in_bytes = hashes.astype(">u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(in_bytes.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(starts)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fp) of every document; fp holds the 64 bits as a signed long."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_signed(fingerprint(t.as_py(), shingle)) for t in texts], pa.int64())

    ship_package(docs.sparkSession)
    return docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fp"))


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each two bits how many have both set."""
    def count(batches):
        both = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS), "n": both.ravel()})

    cells = fps.select("fp").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for row in cells.collect():
        both[row["cell"]] = row["n"]
    return fps.count(), both.reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into groups of even width, each grown from a seed by its strongest correlations."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for part in range(parts):
        group = [min(left)]
        left.remove(group[0])
        while len(group) < BITS // parts + (part < BITS % parts):
            best = max(left, key=lambda bit: (related[bit, group].sum(), -bit))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def expected_work(n: int, both: np.ndarray, group: list[int], threshold: int) -> float:
    """Probes plus expected candidate pairs when a group may differ in ``threshold`` bits (-1: not probed)."""
    if threshold < 0:
        return 0.0
    share = np.diag(both)[group] / max(n, 1)
    near = np.zeros(threshold + 1)
    near[0] = 1
    for differ in 2 * share * (1 - share):
        near = near * (1 - differ) + np.concatenate([[0], near[:-1]]) * differ
    return n * sum(comb(len(group), t) for t in range(threshold + 1)) + n * n / 2 * near.sum()


def plan(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The bit groups with their thresholds; these add up to distance + 1 - groups, so no pair is missed."""
    options = []
    for parts in range(1, distance + 2):
        groups = group_bits(n, both, parts)
        best = {0: (0.0, [])}  # by the sum of thresholds + 1 given so far
        for group in groups:
            best = {total: min((best[total - t - 1][0] + expected_work(n, both, group, t), best[total - t - 1][1] + [t])
                               for t in range(-1, distance + 1) if total - t - 1 in best)
                    for total in range(distance + 2)}
        work, thresholds = best[distance + 1]
        options.append((work, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(options, key=lambda option: option[0])[1]


def _flips(bits, at_most: int) -> list[int]:
    return [_signed(sum(1 << (BITS - 1 - b) for b in chosen))
            for t in range(at_most + 1) for chosen in combinations(bits, t)]


def _longs(values: list[int]):
    return F.array(*[F.lit(v).cast("long") for v in values])


def links(fps: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect all fingerprints (fp, first) within ``distance`` bits of each other.

    Buckets of ordinary size are compared pair by pair.  Fingerprints that
    meet a crowded bucket are linked through midpoints instead: two values
    within the distance share a value halfway, and all that share one are
    linked to its first holder, which takes a fixed number of rows each.
    """
    chosen = plan(*bit_statistics(fps), distance)
    probes = None
    for part, (bits, threshold) in enumerate(chosen):
        key = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << (BITS - 1 - b) for b in bits))).cast("long"))
        some = fps.select("fp", "first", F.lit(part).alias("part"),
                          F.explode(_longs(_flips(bits, threshold))).alias("flip")).withColumn("key", key.bitwiseXOR(F.col("flip")))
        probes = some if probes is None else probes.union(some)
    probes = stored(probes, "probes")
    held = probes.where("flip = 0")
    full = stored(held.groupBy("part", "key").agg(F.count("*").alias("n"))
                  .where(F.col("n") > CROWDED).select("part", "key"), "crowded")
    index = held.join(full, ["part", "key"], "left_anti").select(
        "part", "key", F.col("fp").alias("other"), F.col("first").alias("b"))
    pairs = (probes.join(index, ["part", "key"])
             .where((F.col("fp") != F.col("other")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= distance))
             .select(F.col("first").alias("a"), "b"))

    crowd = probes.join(full, ["part", "key"], "left_semi").select("fp", "first").distinct()
    near = _flips(range(BITS), distance // 2)
    far = _flips(range(BITS), (distance + 1) // 2)[len(near):]
    halfway = stored(crowd.select("first", "fp", F.posexplode(_longs(near + far)).alias("at", "flip"))
                     .select("first", F.col("fp").bitwiseXOR(F.col("flip")).alias("midpoint"),
                             (F.col("at") < len(near)).alias("near")), "midpoints")
    centres = (halfway.groupBy("midpoint").agg(F.min(F.when(F.col("near"), F.col("first"))).alias("b"),
                                               F.count("*").alias("n")).where("n > 1 and b is not null"))
    stars = halfway.join(centres, "midpoint").where("first != b").select(F.col("first").alias("a"), "b")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text, ...).

    component_id is the smallest doc_id reachable over fingerprints that differ
    in at most ``distance`` bits.  Null, empty and blank texts have fingerprint
    zero and are linked like any other.  Repeated rows keep their own output
    row; rows without a doc_id take the component of their fingerprint, or null
    if no row of that fingerprint has an id.  Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    fps = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    roots = components(links(fps.where("first is not null"), distance))
    named = fps.join(roots, F.col("first") == F.col("node"), "left").select(
        "fp", F.coalesce("root", "first").alias("component_id"))
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    Rows without a doc_id are kept; of rows with equal ids one is kept.
    """
    others = stored(near_duplicates(docs, shingle, distance).where("doc_id != component_id").select("doc_id"), "copies")
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    kept = docs.join(others, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("row"), "doc_id", own.alias("own"))
    return kept.dropDuplicates(["doc_id", "own"]).select("row.*")
