"""Repeated passages removed from documents, wherever a run of words has occurred before.

Only parts of texts that may repeat are compared.  Every window of words is
filed under its anchor, the short word sequence in it with the least hash, so
equal windows always meet.  Windows in a row with the same anchor form a piece.
The different pieces of an anchor are streamed, in corpus order, through a
suffix automaton of those before them, whose matching statistics show which
windows have occurred earlier.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.llm.automaton import SuffixAutomaton
from boundqa.llm.common import stored
from boundqa.session import ship_package

#: Words of an anchor.
ANCHOR = 5
#: An anchor with more different pieces than this is shared out by single windows.
CROWDED = 500
#: Pieces that a task hands on together.
AT_ONCE = 50_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words, from the hashes of the words."""
    with np.errstate(over="ignore"):
        whole, done, shift, power, width = None, 0, _ODD, hashes, 1
        while True:
            if n & width:
                part = power[done:]
                if whole is None:
                    whole = part
                else:
                    size = min(len(whole), len(part))
                    whole = whole[:size] * shift + part[:size]
                done += width
            width *= 2
            if width > n:
                break
            power = power[:-(width // 2)] * shift + power[width // 2:]
            shift = shift * shift
        whole = whole[:max(0, len(hashes) - n + 1)]
        whole = (whole ^ (whole >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        return whole ^ (whole >> np.uint64(33))


def pieces(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first window and number of windows of each piece of a text."""
    if len(words) < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    grams, whole = runs(hashes, ANCHOR), runs(hashes, window)
    # The upper half ranks the grams, the lower half is the position, so equal ranks go to the first.
    low = np.uint64(0xFFFFFFFF)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    wide, width = window - ANCHOR + 1, 1
    while width < wide:
        step = min(width, wide - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & low).astype(np.int64)
    start = np.flatnonzero(np.diff(at, prepend=-1))
    n = np.diff(start, append=len(at))
    with np.errstate(over="ignore"):
        content = whole[start] * _ODD + whole[start + n - 1] + n.astype(np.uint64)
    return grams[at[start]].view(np.int64), content.view(np.int64), start, n


def earlier_windows(found: list[tuple[list[bytes], int]], window: int) -> list[int]:
    """For each piece (words, windows), in corpus order, a bit for every window that an earlier piece has."""
    automaton, masks = SuffixAutomaton(), []
    for words, n in found:
        lengths = automaton.matching(words)
        masks.append(sum(1 << i for i in range(n) if lengths[i + window - 1] >= window))
        automaton.add(words)
    return masks


def _located(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, piece, doc, start, n) of every piece of the texts."""
    def scan(batches):
        for batch in batches:
            found, rows = [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                anchor, content, start, n = pieces((text.as_py() or b"").split(), window)
                found.append((anchor, content, np.full(len(n), doc, np.int64), start, n.astype("i4")))
                rows += len(n)
                if rows > AT_ONCE:
                    yield together(found)
                    found, rows = [], 0
            if rows:
                yield together(found)

    def together(found):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "piece", "doc", "start", "n"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, "anchor long, piece long, doc long, start long, n int")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """(doc, start, mask): a bit for each window from ``start`` on that occurs earlier in the corpus."""
    named = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    located = stored(_located(named, window), "located")
    twice = stored(located.groupBy("anchor").agg(F.count("*").alias("times"))
                   .where("times > 1").select("anchor"), "anchors")
    places = stored(located.join(twice, "anchor"), "places")
    different = stored(places.groupBy("anchor", "piece").agg(
        F.min(F.struct("doc", "start", "n")).alias("first")).select("anchor", "piece", "first.*"), "pieces")
    kinds = stored(different.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "contested")
    asked = different.join(kinds, "anchor").groupBy("doc").agg(F.collect_list(F.struct(
        "anchor", "piece", "start", "n", (F.col("kinds") > CROWDED).alias("crowded"))).alias("pieces"))

    def cut(batches):
        names = ["anchor", "piece", "doc", "start", "n", "crowded", "words"]
        for batch in batches:
            for doc, text, wanted in zip(batch["doc_id"], batch["text"], batch["pieces"]):
                words, doc = text.as_py().split(), doc.as_py()
                rows = [(p["anchor"], p["piece"], doc, p["start"], p["n"], p["crowded"],
                         b" ".join(words[p["start"]:p["start"] + p["n"] + window - 1])) for p in wanted.as_py()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()))], names)

    texts = stored(named.join(asked, named.doc_id == asked.doc).select("doc_id", F.col("text").cast("binary").alias("text"), "pieces")
                   .mapInArrow(cut, "anchor long, piece long, doc long, start long, n int, crowded boolean, words binary"), "texts")

    def match(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for anchor, group in groupby(rows, key=lambda r: r["anchor"]):
            group = list({r["piece"]: r for r in group}.values())  # CROWDED at most; once each if a doc_id is repeated
            masks = earlier_windows([(r["words"].split(), r["n"]) for r in group], window)
            yield pa.RecordBatch.from_pydict({"anchor": pa.array([anchor] * len(group), pa.int64()),
                                              "piece": pa.array([r["piece"] for r in group], pa.int64()),
                                              "mask": pa.array(masks, pa.int64())})

    matched = (texts.where("not crowded").drop("crowded").repartition("anchor")
               .sortWithinPartitions("anchor", "doc", "start").mapInArrow(match, "anchor long, piece long, mask long"))
    # Pieces of crowded anchors are compared window by window, each window by its whole text's digest.
    parts = F.split(F.col("words").cast("string"), " ")
    single = stored(texts.where("crowded").select("anchor", "piece", "doc", "start", parts.alias("parts"),
                                                  F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
                    .select("anchor", "piece", "i", F.struct("doc", (F.col("start") + F.col("i")).alias("start")).alias("at"),
                            F.md5(F.array_join(F.slice("parts", F.col("i") + 1, window), " ")).alias("digest")), "windows")
    first = single.groupBy("digest").agg(F.min("at").alias("first"))
    spread = single.join(first, "digest").groupBy("anchor", "piece").agg(
        F.bit_or(F.when(F.col("at") != F.col("first"), F.expr("shiftleft(1L, i)")).otherwise(F.lit(0).cast("long"))).alias("mask"))
    masks = stored(matched.union(spread), "masks")

    # Stored, so that the join below deals both its sides out anew and can split a passage that very many share.
    firsts = stored(different.join(masks, ["anchor", "piece"], "left").select(
        "anchor", "piece", F.col("doc").alias("first_doc"), F.col("start").alias("first_start"),
        F.coalesce("mask", F.lit(0)).alias("mask")), "firsts")
    own = (F.col("doc") == F.col("first_doc")) & (F.col("start") == F.col("first_start"))
    return places.join(firsts, ["anchor", "piece"]).select(
        "doc", "start", F.when(own, F.col("mask")).otherwise(F.expr("shiftleft(1L, n) - 1")).alias("mask")).where("mask != 0")


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row of ``docs`` (doc_id, text, ...).

    Words are separated by ASCII white space.  A word is removed if any run of
    ``window`` words that covers it also starts earlier: in a document with a
    smaller doc_id or earlier in the same one.  ``kept`` joins the other words
    by single spaces.  Null texts have no words.  Rows without a doc_id stay
    whole and are compared with none.  Rows that share a doc_id count as one
    document and lose the words at the same places.  ``window`` is from 6 to 60.
    """
    ship_package(docs.sparkSession)
    spans = repeated_windows(docs, window).groupBy("doc").agg(F.collect_list(F.struct("start", "mask")).alias("spans"))

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def clean(texts: pa.Array, found: pa.Array) -> pa.Array:
        totals, removed, kept = [], [], []
        for text, spans in zip(texts, found):
            words = (text.as_py() or b"").split()
            gone = np.zeros(len(words) + 1, np.int64)
            for span in spans.as_py() or []:
                for i in range(span["mask"].bit_length()):
                    if span["mask"] >> i & 1 and span["start"] + i < len(words):
                        gone[span["start"] + i] += 1
                        gone[min(span["start"] + i + window, len(words))] -= 1
            left = np.cumsum(gone)[:-1] == 0
            totals.append(len(words))
            removed.append(len(words) - int(left.sum()))
            kept.append(b" ".join(w for w, stays in zip(words, left.tolist()) if stays))
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return (texts.join(spans, texts.doc_id == spans.doc, "left").select("doc_id", clean("text", "spans").alias("r"))
            .select("doc_id", "r.*"))
