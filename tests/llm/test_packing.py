"""Packing: tokens come back whole, sequences are full, and bounds hold against exhaustive search."""
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from boundqa.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def checked_sequences(rows, capacity):
    """Number of sequences, after a check that pieces fill each one from 0 without gaps."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


def fewest_by_search(sizes, capacity):
    best = len(sizes)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] + sizes[i] <= capacity:
                place(i + 1, bins[:j] + [bins[j] + sizes[i]] + bins[j + 1:])
        place(i + 1, bins + [sizes[i]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_optimum():
    rng = random.Random(2)
    for _ in range(120):
        sizes = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 8))), reverse=True)
        best = fewest_by_search(sizes, 20)
        assert packing.fewest_bins(np.array(sizes), 20) <= best <= len(packing.best_fit_decreasing(np.array(sizes), 20)[2])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(monkeypatch, name):
    texts = ["It's  HERE, isn't it?! (No.) 3.14 1,000;", "Café été.  x y »z«, \U0001f600! 你好。", "don't... a.b,c", None,
             "", " \n\t", "<|endoftext|>. x", "<|ENDOFTEXT|>", "Ångstrom, İI ΣΣ.", "x" * 5_000 + "!", "a*** b&&&. c's' d'- x<|endoftext|> e)'s", "e\u0301.\u0301 .\u0301,"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordTokens(file.read())
    for at_once in (1, 60, 16_000_000):
        monkeypatch.setattr(packing, "AT_ONCE", at_once)
        got = encoder.ids(pa.array([t and t.encode() for t in texts], pa.binary()))
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_pieces_hold_all_tokens(spark):
    texts = [None, "", "one two", "many words " * 40, "three"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.token_pieces(docs, PATH, capacity=16, end=1).collect()
    whole = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == [16 * r.piece for r in own] and all(r.length == 16 for r in own[:-1])


@pytest.mark.parametrize("sizes", ["small", "large", "mixed"])
def test_groups_exchange_until_sequences_are_few(spark, sizes):
    rng = random.Random(6)
    lengths = {"small": [rng.randint(1, 30) for _ in range(3_000)], "large": [rng.randint(30, 70) for _ in range(2_000)],
               "mixed": [rng.choice([100, 51, 34, 3, 60]) for _ in range(2_000)]}[sizes]
    rows = spark.createDataFrame([(i % 50, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    packed = packing.pack(rows, capacity=100, group_rows=150).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == sorted((i % 50, n) for i, n in enumerate(lengths))
    alone = len(packing.best_fit_decreasing(np.array(lengths), 100)[2])
    assert packing.fewest_bins(np.array(lengths), 100) <= checked_sequences(packed, 100) <= 1.02 * alone + 1
    assert packing.pack(rows.limit(0)).count() == 0
