"""Periodic runs against brute force, on small texts with nulls, blanks and long repetition."""
import random

import numpy as np

from boundqa.llm import queries, runs


def brute_runs(words, least_words, least_periods):
    found = set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q and not any(a <= i and i + j - i + q <= a + n and q % p == 0 for a, n, p in found):
                found.add((i, j - i + q, q))
            i = max(j, i) + 1
    return sorted((a, n, q) for a, n, q in found if n >= max(least_words, least_periods * q))


def brute_collapsed(words, found):
    gone = {i for a, n, q in found for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_words(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        root = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 25))]
        words += (root * rng.randint(1, 7))[:rng.randint(1, 120)]
    return words


def test_all_runs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        words = random_words(rng)
        numbers = np.array([ord(w) for w in words], np.int64)
        assert [tuple(r) for r in runs.all_runs(numbers).tolist()] == brute_runs(words, 2, 2), words


def test_runs_of_texts_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "x " * 6, "x " * 5, "a b a b a b a b", "y" + " long words here" * 9_000]
    texts += ["  ".join(random_words(rng)) for _ in range(150)]
    texts += [" ".join(f"w{rng.randint(0, 60)}" for _ in range(300)), texts[6]]
    docs = spark.createDataFrame([(i if i else None, t, 1, 2) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs int, words int")
    got = {r.doc_id or 0: r for r in runs.find_runs(docs).collect()}
    assert runs.find_runs(docs).columns == ["doc_id", "text", "words", "runs", "collapsed"] and len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        if len(words) > 9_000:
            assert [tuple(r) for r in got[i].runs] == [(1, 27_000, 3)] and got[i].collapsed == "y long words here"
            continue
        expected = brute_runs(words, 6, 4)
        assert [tuple(r) for r in got[i].runs] == expected and got[i].collapsed == brute_collapsed(words, expected), text


def test_longest_run_is_reported_first_of_ties(spark):
    docs = spark.createDataFrame([(1, "q a a a a a a b c d c d c d c d z"), (2, "a a a a a a b b b b b b"), (3, None)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    assert (rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli, rows[1].n_runs) == (8, 8, 2, 4000, 2)
    assert (rows[2].start, rows[2].length) == (0, 6) and rows[3].start is None and rows[3].n_runs == 0
    assert queries.run_digests(docs.limit(0)).count() == 0
