"""Packing documents into training sequences of a fixed length by best-fit decreasing.

Documents become token pieces no longer than a sequence.  The pieces are dealt
to groups, each packed in one task: longest piece first, each into the fullest
sequence that still has room.  Dual-feasible functions give a lower bound on the
number of sequences, which certifies most groups at once.  What certified groups
leave in their loosest sequence, and every sequence with room of the groups with
a gap, is exchanged: dealt anew, to fewer groups, and packed again.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from boundqa.llm.common import positions, stored
from boundqa.session import ship_package

#: Words whose ids a task remembers before it starts afresh, and bytes of text it splits at once; both bound its memory.
REMEMBERED, AT_ONCE = 1_000_000, 16_000_000
#: Punctuation that may be cut off a word's end; that of special tokens is left out.
CLOSING = b".,;:!?)]}\"'*&$%#@+=/~^-"
PROBE = "Two words, it's THREE: a.b (c)! 42"


class WordTokens:
    """Token ids of texts, found word by word, so that each different word is encoded once.

    That is right for tokenizers that ignore case and white space, keep letters
    and the punctuation after them apart and take plain letters as they are.  With any other, as a probe
    tells, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {b"": b""}
        parts = ["two", "words", ",", "it's", "three", ":", "a.b", "(c)!", "42"]
        self.by_word = self._encode([PROBE])[0] == b"".join(self._encode(parts))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of new words.  Plain letters need none of the tokenizer's clean-up, only its model."""
        plain = [w for w in words if w.isalpha() and w.islower()]  # of bytes, so ASCII letters only
        model = self.tokenizer.model
        self.known.update((w, array("I", [t.id for t in model.tokenize(w.decode())]).tobytes()) for w in plain)
        others = list(words.difference(plain))
        self.known.update(zip(others, self._encode([w.decode("utf-8", "replace") for w in others])))

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of different words; what differs in closing punctuation only is encoded once."""
        if len(self.known) > REMEMBERED:
            self.known = {b"": b""}
        cores = [w.rstrip(CLOSING) for w in words]
        cores = [core if core[-1:].isalnum() else word for core, word in zip(cores, words)]
        rests = [word[len(core):] for core, word in zip(cores, words)]
        self._learn(set(cores).union(rests).difference(self.known))
        return [self.known[core] + self.known[rest] if rest else self.known[core] for core, rest in zip(cores, rests)]

    def ids(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text (binary, null: none) as little-endian unsigned 32-bit numbers."""
        if not self.by_word:
            yield from (self._encode([(t.as_py() or b"").decode("utf-8", "replace")])[0] for t in texts)
            return
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            end = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + AT_ONCE, "right")))
            some = pc.fill_null(texts[first:end], b"").view(pa.string())
            if not pc.any(pc.match_substring(some, "<|")).as_py():  # special tokens keep their case
                some = pc.ascii_lower(some)
            split = pc.ascii_split_whitespace(some)
            words = split.flatten().dictionary_encode()
            ids = self._word_ids(words.dictionary.view(pa.binary()).to_pylist()).__getitem__
            codes, ends = words.indices.to_numpy(), split.value_lengths().to_numpy().cumsum()
            for a, b in zip([0, *ends], ends):
                yield b"".join(map(ids, codes[a:b].tolist()))
            first = end


@lru_cache(maxsize=2)
def word_tokens(definition: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    return WordTokens(definition)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end: int = 1) -> DataFrame:
    """``docs`` (text, ...) without the text, one row per piece of at most ``capacity`` tokens.

    A document is its text's ids by the ``tokenizer`` definition at that local
    path, then the id ``end``.  Only documents longer than ``capacity`` are cut,
    into full pieces and a rest.  Adds piece (from 0), start (the document's ids
    before it), length and ids (little-endian unsigned 32-bit); columns of these
    names are replaced.  Null texts count as empty ones and give one piece.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # a vocabulary file of a few MB
    size, last = 4 * capacity, np.array([end], "<u4").tobytes()

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        pieces = []
        for ids in word_tokens(definition.value).ids(texts):
            ids += last
            pieces.append([ids[at:at + size] for at in range(0, len(ids), size)])
        return pa.array(pieces, pa.list_(pa.binary()))

    kept = [c for c in docs.columns if c not in ("text", "piece", "start", "length", "ids")]
    return docs.select(*kept, F.posexplode(cut(F.col("text").cast("binary"))).alias("piece", "ids")).select(
        *kept, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``sizes`` need, the best of two families of dual-feasible functions."""
    if not len(sizes):
        return 0
    size, n = np.unique(sizes.astype(np.int64), return_counts=True)
    total = int(size @ n)
    best = -(-total // capacity)
    # Sizes over capacity - t count as whole bins, those under t as nothing.
    for t in size[size <= capacity // 2]:
        whole, some = size > capacity - t, (size >= t) & (size <= capacity - t)
        best = max(best, int(n[whole].sum()) - (-int(size[some] @ n[some]) // capacity))
    # Sizes are rounded to k-ths of a bin; exact multiples of 1 / (k + 1) keep their share.
    for k in range(1, 33):
        steps = (k + 1) * size
        exact = steps % capacity == 0
        share = np.where(exact, k * size, steps // capacity * capacity)
        best = max(best, -(-int(share @ n) // (k * capacity)))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset) of each size and the fill of each bin: longest first, each into the fullest bin with room."""
    bins, offsets, fill = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    with_room = [[] for _ in range(capacity + 1)]  # bins by the room they have left
    rooms = 0  # bit r is set where some bin has room r
    for i, size in zip(order := np.argsort(-sizes, kind="stable"), sizes[order].tolist()):
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = chosen, fill[chosen]
        fill[chosen] += size
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(fill, np.int64)


def settled_bins(sizes: np.ndarray, fill: np.ndarray, capacity: int) -> np.ndarray:
    """Which bins of a group may stay: all but the loosest if the bound certifies their number, else the full ones."""
    settled = fill == capacity
    if len(fill) == fewest_bins(sizes, capacity):
        settled[:] = True
        settled[fill.argmin()] = fill.min() == capacity
    return settled


def pack(pieces: DataFrame, capacity: int = 4096, group_rows: int = 200_000) -> DataFrame:
    """``pieces`` (length, ...) with sequence_id and offset: as few sequences of ``capacity`` as it can.

    Lengths are from 1 to ``capacity``; other ones, and null, are an error.
    Pieces fill a sequence without gaps.  All columns travel along, so leave
    token ids out and join them later; columns named sequence_id or offset are
    replaced.  Repeated rows are packed each.  About ``group_rows`` pieces are
    packed in one task, up to four times as many in exchanges.  These end when
    one group is left or no longer save a sequence.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    size = F.col("length").cast("int")
    checked = F.when(size.between(1, capacity), size).otherwise(F.raise_error(F.lit("length outside 1 to capacity")).cast("int"))
    waiting = stored(pieces.select(F.struct(*kept).alias("row"), checked.alias("size"),
                                   F.monotonically_increasing_id().alias("number")), "pieces")
    target = T.StructType([*waiting.schema.fields, *T.StructType.fromDDL(
        "sequence_id long, offset long, settled boolean").fields])
    n, before, first, larger, done = waiting.count(), None, 0, 1, []

    while True:
        groups = max(1, -(-n // (group_rows * larger)))

        def fill_sequences(key: tuple, group: pa.Table) -> pa.Table:
            sizes = group["size"].to_numpy()
            bins, offsets, fill = best_fit_decreasing(sizes, capacity)
            settled = np.ones(len(fill), bool) if groups == 1 else settled_bins(sizes, fill, capacity)
            sequence = (first + key[0].as_py() << 32) + bins
            return group.drop_columns("group").append_column("sequence_id", pa.array(sequence)).append_column(
                "offset", pa.array(offsets)).append_column("settled", pa.array(settled[bins]))

        # Dealt out in the order of their sizes, all groups get pieces of all sizes alike.
        dealt = waiting.withColumn("group", F.lit(0)) if groups == 1 else positions(
            waiting, [], ["size", "number"], "group").withColumn("group", (F.col("group") % groups).cast("int"))
        packed = stored(dealt.groupBy("group").applyInArrow(fill_sequences, target), "packed")
        sequences, open_, n = packed.groupBy("sequence_id", "settled").agg(F.count("*").alias("n")).agg(
            F.count("*"), F.count_if(~F.col("settled")), F.sum(F.when(~F.col("settled"), F.col("n")))).first()
        if not open_ or (before is not None and sequences >= before):
            done.append(packed)
            break
        done.append(packed.where("settled"))
        waiting, before, first = packed.where("not settled").select("row", "size", "number"), open_, first + groups
        larger = min(4, 2 * larger)

    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select("row.*", "sequence_id", "offset")
