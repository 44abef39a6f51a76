"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run's words equal those one period earlier, and no neighbouring word extends
it.  Every run of a text contains a Lyndon word as long as its period, which is
the longest one that starts there in one of two orders of the words ("The runs
theorem", Bannai et al. 2017).  So each position gives two candidates, extended
both ways by the longest common extensions.  These come from suffix trees of the
words and of their reversal: the common start of two suffixes is as deep as the
lowest node above both, a minimum over the tour of the tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.session import ship_package

#: Periods up to this one are looked for by comparing words directly, longer ones by repeated stretches of as many words.
SHORT = 8


class SuffixTree:
    """The suffix tree of a sequence of numbers, built from left to right by Ukkonen's method.

    A terminal below all numbers ends it.  ``rank`` is the place of each suffix
    in their order; ``common`` gives the length of the common start of suffixes.
    """

    def __init__(self, symbols: list[int]):
        text = [*symbols, -1]
        far = len(text) + 1
        # Per node: where its edge starts in the text and how long it is, its children and its suffix link.
        begin, length, below, link = [0], [far], [{}], [0]
        node = left = 0  # the active point: ``left`` words below ``node`` are still to be added
        for at, word in enumerate(text):
            left += 1
            waiting = 0
            while left:
                head = text[at + 1 - left]
                child = below[node].get(head)
                while child is not None and left > length[child]:
                    node, left = child, left - length[child]
                    head = text[at + 1 - left]
                    child = below[node].get(head)
                if child is None:
                    below[node][head] = len(begin)
                    begin.append(at + 1 - left)
                    length.append(far)
                    below.append(None)
                    link.append(0)
                    link[waiting] = node
                    waiting = 0
                else:
                    found = text[begin[child] + left - 1]
                    if found == word:
                        link[waiting] = node
                        break
                    middle = len(begin)
                    begin += [begin[child], at]
                    length += [left - 1, far]
                    below += [{found: child, word: middle + 1}, None]
                    link += [0, 0]
                    begin[child] += left - 1
                    if length[child] < far:
                        length[child] -= left - 1
                    below[node][head] = middle
                    link[waiting] = middle
                    waiting = middle
                if node:
                    node = link[node]
                else:
                    left -= 1

        # The tour visits leaves in the order of their suffixes and notes the depth of the node it turns at.
        order, turns, stack = [], [], [(0, 0, False)]
        while stack:
            node, depth, turned = stack.pop()
            if turned:
                turns.append(depth)
            if below[node] is None:
                order.append(begin[node] - depth)
            else:
                depth += length[node] if node else 0
                children = [below[node][word] for word in sorted(below[node], reverse=True)]
                stack += [(child, depth, True) for child in children[:-1]]
                stack.append((children[-1], depth, False))
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [np.array(turns, np.int32)]
        while 2 ** len(self.least) <= len(turns):
            last, step = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes that start at ``a`` and ``b``, all different, have in common."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp(high - low)[1] - 1
        depth = np.empty(len(low), np.int64)
        for k in np.unique(level):
            some = level == k
            depth[some] = np.minimum(self.least[k][low[some]], self.least[k][high[some] - 2 ** k])
        return depth


def next_lower(values: list[int]) -> list[int]:
    """For each value the place of the next lower one, or the end."""
    places, open_ = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            places[open_.pop()] = i
        open_.append(i)
    return places


def all_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run with at least two periods."""
    n = len(words)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    forward, backward = SuffixTree(words.tolist()), SuffixTree(words[::-1].tolist())
    rank = forward.rank
    starts = np.arange(n)
    lower, higher = np.array(next_lower(rank.tolist()))[:n], np.array(next_lower((-rank[:n]).tolist()))
    start = np.concatenate([starts, starts[higher < n]])
    period = np.concatenate([lower, higher[higher < n]]) - start
    right = forward.common(start, start + period)
    before = backward.common(n - start, n - start - period)
    found = np.column_stack([start - before, before + period + right, period])
    return np.unique(found[found[:, 1] >= 2 * period], axis=0)


def stretches(flags: np.ndarray, least: int) -> np.ndarray:
    """(first, end) of each unbroken stretch of at least ``least`` set flags."""
    if np.count_nonzero(flags) < least:
        return np.zeros((0, 2), np.int64)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]))).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= least]


def suspects(words: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int]]:
    """Parts of a text that hold all its runs whole, with their neighbours; most texts have none.

    In a run of period q all words but the first q equal the one q earlier, and
    so do all stretches of a few words.
    """
    n, found = len(words), []
    for q in range(1, min(SHORT, n // least_periods) + 1):
        hits = stretches(words[q:] == words[:-q], max(least_words, least_periods * q) - q)
        found += [(a - 1, b + q + 1) for a, b in hits.tolist()]
    if n >= max(least_words, least_periods * (SHORT + 1)):
        mixed, width = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
        while width < SHORT:
            mixed = (mixed[:-width] ^ (mixed[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + mixed[width:]
            width *= 2
        order = np.argsort(mixed, kind="stable")
        again = np.zeros(len(mixed), bool)
        again[order[1:]] = mixed[order[1:]] == mixed[order[:-1]]
        hits = stretches(again, (least_periods - 1) * (SHORT + 1) - SHORT + 1)
        found += [(a - (b - a + SHORT) // (least_periods - 1) - 1, b + SHORT) for a, b in hits.tolist()]
    merged = []
    for a, b in sorted(found):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    return [(max(a, 0), min(b, n)) for a, b in merged]


def text_runs(text: bytes, least_words: int, least_periods: int) -> tuple[np.ndarray, bytes]:
    """The runs of a text, by start and period, and its words without those that repeat a run's first period."""
    split = text.split()
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for w in split], np.int64)
    found = [np.zeros((0, 3), np.int64)]
    for a, b in suspects(words, least_words, least_periods):
        runs = all_runs(words[a:b])
        found.append(runs[runs[:, 1] >= np.maximum(least_words, least_periods * runs[:, 2])] + [a, 0, 0])
    runs = np.concatenate(found)
    if not len(runs):
        return runs, b" ".join(split)
    runs = runs[np.lexsort([runs[:, 2], runs[:, 0]])]
    change = np.zeros(len(split) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return runs, b" ".join([w for w, over in zip(split, np.cumsum(change)) if not over])


def find_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """``docs`` (text, ...) with their periodic runs and the text that is left without the repetition.

    ``runs`` lists start (word number), length and period of every run of at
    least ``least_words`` words and ``least_periods`` periods, by start, then
    period.  ``collapsed`` is the text's words, joined by one space, without
    those in a run after its first period.  Texts are split at ASCII white space.
    Null and blank texts have no runs and an empty ``collapsed``.  Each row is
    read on its own; columns named runs or collapsed are replaced.  Only parts
    of a text that may hold a run are indexed, so ordinary texts cost little.
    """
    ship_package(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:binary>")
    def detect(texts: pa.Array) -> pa.Array:
        found = [text_runs(t.as_py() or b"", least_words, least_periods) for t in texts]
        every = np.concatenate([np.zeros((0, 3), np.int64), *[runs for runs, _ in found]])
        ends = np.cumsum([0, *[len(runs) for runs, _ in found]])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(np.ascontiguousarray(column)) for column in every.T], fields=list(run)))
        return pa.StructArray.from_arrays([lists, pa.array([c for _, c in found], pa.binary())], ["runs", "collapsed"])

    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    found = docs.select(F.struct(*kept).alias("row"), detect(F.col("text").cast("binary")).alias("found"))
    return found.select("row.*", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))
