"""Training passages that give away benchmark items.

The items form a small BM25 index.  Every passage of every document queries it,
with block-max WAND leaving out items that cannot reach the threshold, and what
is found counts only if the item's question and answer both occur in the passage.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.session import ship_package

WORDS = re.compile(r"\w+")
K1, B = 1.2, 0.75
#: Blocks that the items of an index are divided into; each term has its highest impact in each.
BLOCKS = 64
#: Query terms whose impacts are added up at once; bounds the memory that a very long text takes.
AT_ONCE = 200_000
#: Words that are compared at a time when question and answer are verified.
GRAM = 5


def tokens(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def grams(words: list[str]) -> set[tuple[str, ...]]:
    n = min(GRAM, len(words))
    return set(zip(*(words[i:] for i in range(n)))) if n else set()


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item without a separate answer before its last sentence, which counts as the answer."""
    ends = [m.end() for m in re.finditer(r"[.!?]\s+(?=\S)", text)]
    return (text[:ends[-1]], text[ends[-1]:]) if ends else (text, "")


@dataclass
class Index:
    """BM25 impacts, as shares of the score that an item's own text would get."""
    items: list[int]
    questions: list[set]
    answers: list[set]
    terms: dict[str, int]
    postings: list[tuple[np.ndarray, np.ndarray]]  # positions of items, impacts
    block: int
    highest: np.ndarray  # impact by term and block of items
    stride: int


def build_index(items: list[tuple[int, str, str]]) -> Index:
    """Index (item_id, question, answer); items without words are left out."""
    kept = [(i, q, a, q + a) for i, q, a in ((i, tokens(q), tokens(a)) for i, q, a in items) if q or a]
    frequency = Counter(w for *_, words in kept for w in set(words))
    # Items with the same commonest words, so in one language, share blocks.
    kept.sort(key=lambda k: sorted(set(k[3]), key=lambda w: (-frequency[w], w))[:3])
    mean = sum(len(words) for *_, words in kept) / max(1, len(kept))
    found = defaultdict(list)
    for at, (*_, words) in enumerate(kept):
        counts = Counter(words)
        impact = {w: np.log(1 + (len(kept) - frequency[w] + 0.5) / (frequency[w] + 0.5))
                  * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words) / mean)) for w, tf in counts.items()}
        whole = sum(impact.values())
        for w, x in impact.items():
            found[w].append((at, x / whole))
    block = max(4, -(-len(kept) // BLOCKS))
    highest = np.zeros((len(found), -(-len(kept) // block)), np.float32)
    terms, postings = {}, []
    for word, entries in found.items():
        ids, impacts = np.array([e[0] for e in entries]), np.array([e[1] for e in entries])
        np.maximum.at(highest[len(postings)], ids // block, impacts)
        terms[word] = len(postings)
        postings.append((ids, impacts))
    return Index([k[0] for k in kept], [grams(k[1]) for k in kept], [grams(k[2]) for k in kept], terms, postings,
                 block, highest, max([64, *(len(k[3]) for k in kept)]))


def retrieve(index: Index, terms: np.ndarray, block: int, threshold: float) -> list[tuple[int, float]]:
    """(position, score) of the items in one block that score at least ``threshold`` for distinct query terms.

    Lists are kept in the order of their next items.  The pivot is the first
    item that the highest impacts up to its list could lift to the threshold;
    items before it are skipped.
    """
    threshold -= 1e-6
    lists = []
    for term in terms[index.highest[terms, block] > 0].tolist():
        ids, impacts = index.postings[term]
        here = slice(*np.searchsorted(ids, [block * index.block, (block + 1) * index.block]))
        lists.append((ids[here].tolist(), impacts[here].tolist(), float(index.highest[term, block])))
    at, found = [0] * len(lists), []
    while True:
        order = sorted((ids[at[i]], i) for i, (ids, _, _) in enumerate(lists) if at[i] < len(ids))
        bound, pivot = 0.0, None
        for item, i in order:
            bound += lists[i][2]
            if bound >= threshold:
                pivot = item
                break
        if pivot is None:
            return found
        score = 0.0
        for item, i in order:
            if item > pivot:
                break
            ids, impacts, _ = lists[i]
            while at[i] < len(ids) and ids[at[i]] < pivot:
                at[i] += 1
            if at[i] < len(ids) and ids[at[i]] == pivot:
                score += impacts[at[i]]
                at[i] += 1
        if score >= threshold:
            found.append((pivot, score))


def overlap(part: set, passage: set) -> float:
    return len(part & passage) / len(part)


def find_items(text: str | None, index: Index, threshold: float, similarity: float) -> dict[int, float]:
    """The verified items in a whole text, by item id with their best scores.

    Passages are two strides long and begin at each stride, so one of them
    holds any item in full.  Blocks of items that a passage's distinct words
    cannot lift to the threshold are left out at once.
    """
    words = tokens(text)
    if not words or not index.items:
        return {}
    none, step = len(index.postings), index.stride
    ids = np.fromiter((index.terms.get(w, none) for w in words), np.int64, len(words))
    at = np.flatnonzero(ids < none)
    found: dict[int, float] = {}
    if not len(at):
        return found
    own = at // step
    keys = np.unique(np.concatenate([own, np.maximum(own - 1, 0)]) * none + np.tile(ids[at], 2))
    passages, terms = np.divmod(keys, none)
    starts = np.flatnonzero(np.diff(passages, prepend=-1))
    ends = np.append(starts[1:], len(keys))
    for some in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts // AT_ONCE)) + 1):
        first = starts[some[0]]
        bounds = np.add.reduceat(index.highest[terms[first:ends[some[-1]]]], starts[some] - first, axis=0)
        for row, block in np.argwhere(bounds >= threshold - 1e-4).tolist():
            s, e = starts[some[row]], ends[some[row]]
            hits = retrieve(index, terms[s:e], block, threshold)
            if not hits:
                continue
            begin = int(passages[s]) * step
            inside = words[begin:begin + 2 * step]
            runs = {n: set(zip(*(inside[i:] for i in range(n)))) for n in range(1, GRAM + 1)}
            for item, score in hits:
                parts = [p for p in (index.questions[item], index.answers[item]) if p]
                if all(overlap(p, runs[len(next(iter(p)))]) >= similarity for p in parts):
                    found[index.items[item]] = max(score, found.get(index.items[item], 0.0))
    return found


def index_shards(items: DataFrame, shard_bytes: int = 8_000_000) -> list[Index]:
    """Indexes of ``items`` (item_id, text or question, answer), each over about ``shard_bytes`` of text at most."""
    if "question" in items.columns:
        rows = items.select("item_id", "question", "answer" if "answer" in items.columns else F.lit("").alias("answer"))
    else:
        rows = items.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))
    rows = rows.where("item_id is not null").distinct()
    size = rows.agg(F.sum(F.octet_length(F.concat_ws("", "question", "answer")))).first()[0] or 0
    shards = []
    for part in range(n := size // shard_bytes + 1):
        some = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == part).orderBy("item_id", "question").collect()
        shards.append(build_index([(r[0], r[1] or "", r[2]) if r[2] is not None else (r[0], *question_and_answer(r[1] or ""))
                                   for r in some]))
    return shards


def _search(shared, threshold: float, similarity: float):
    """A column function that finds the items of one broadcast index in texts."""
    @F.arrow_udf("array<struct<item_id:long,score:double>>")
    def search(texts: pa.Array) -> pa.Array:
        found = [find_items(t.as_py(), shared.value, threshold, similarity) for t in texts]
        return pa.array([[{"item_id": i, "score": s} for i, s in sorted(f.items())] for f in found],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())])))

    return search


def mark_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, similarity: float = 0.8) -> DataFrame:
    """``docs`` (text, ...) with the column leaks: an array of (item_id, score) for the items that each text contains.

    An item is retrieved if a passage reaches ``threshold`` of the BM25 score
    of the item's own text.  It is confirmed if ``similarity`` of the five-word
    sequences of both its question and its answer occur in the passage.  Null
    and empty texts and items have no leaks; repeated rows get the same ones.
    A column named leaks is replaced.
    """
    ship_package(docs.sparkSession)
    marked = docs.withColumn("leaks", F.array().cast("array<struct<item_id:long,score:double>>"))
    for index in index_shards(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        marked = marked.withColumn("leaks", F.concat("leaks", _search(shared, threshold, similarity)("text")))
    return marked


def leaked_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, score) for every benchmark item found in a document; see ``mark_leaks``."""
    return (mark_leaks(docs.select("doc_id", "text"), items, threshold, similarity)
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.score"))
