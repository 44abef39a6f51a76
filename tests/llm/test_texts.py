"""Text operators against brute force, on small made-up rows with nulls, blanks, ties and repeats."""
import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from boundqa.llm import chat, decontaminate, quality, simhash, substrings, toxicity
from boundqa.llm.automaton import SuffixAutomaton


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    passage = [rng.choice(words) for _ in range(45)]
    texts = [None, "", " \n", "one", "Le " * 60]
    for _ in range(40):
        own = [rng.choice(words) for _ in range(rng.randint(1, 90))]
        at, cut = rng.randint(0, len(own)), rng.randint(0, 20)
        texts.append(" ".join(own[:at] + passage[cut:cut + rng.randint(0, 45)] + own[at:]))
    texts += texts[5:9] + [texts[10] + " x", texts[10].upper()]
    return spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")


def repeats_removed(texts, window=20):
    seen, out = set(), []
    for text in texts:
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone[i:i + window] = [True] * window
            seen.add(run)
        out.append((len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return out


@pytest.mark.parametrize("crowded", [500, 1])
def test_repeated_passages_match_brute_force(docs, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    got = substrings.remove_repeats(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept) for r in got] == repeats_removed(texts)


@pytest.mark.parametrize("crowded", [500, 1])
def test_rows_that_share_an_id_lose_nothing_to_each_other(spark, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    shared = " ".join(f"s{i}" for i in range(40))
    texts = [(1, f"a b c {shared} d"), (1, f"a b c {shared} d"), (2, f"x {shared} y z"), (3, f"{shared} q"), (3, f"{shared} q")]
    rows = substrings.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(1, 0), (1, 0), (2, 40), (3, 40), (3, 40)]


def test_rows_without_id_stay_whole(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (None, text), (4, text)], "doc_id long, text string")
    assert [r.n_removed for r in substrings.remove_repeats(docs).collect()] == [0, 0, 0]
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_automaton_finds_longest_shared_runs():
    rng = random.Random(5)
    for _ in range(200):
        known = [[rng.choice("abc") for _ in range(rng.randint(0, 12))] for _ in range(3)]
        asked = [rng.choice("abcd") for _ in range(12)]
        automaton = SuffixAutomaton()
        for text in known:
            automaton.add(text)
        runs = {"".join(t[i:j]) for t in known for i in range(len(t)) for j in range(i + 1, len(t) + 1)} | {""}
        want = [max(n for n in range(i + 2) if "".join(asked[i + 1 - n:i + 1]) in runs) for i in range(len(asked))]
        assert automaton.matching(asked) == want


def groups_by_brute_force(values, distance):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    return [find(v) for v in values]


def test_near_duplicates_match_brute_force(docs):
    def fingerprint(text):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.orderBy("doc_id").collect()
    values = [fingerprint(r.text) for r in rows]
    roots = groups_by_brute_force(values, 2)
    first = {}
    for row, root in zip(rows, roots):
        first.setdefault(root, row.doc_id)
    want = sorted((r.doc_id, f"{v:016x}", first[g]) for r, v, g in zip(rows, values, roots))
    assert sorted(tuple(r) for r in simhash.near_duplicates(docs).collect()) == want
    assert simhash.drop_near_duplicates(docs).count() == len(set(roots))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("crowded", [130, 2])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, distance, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(8)})
    fps = spark.createDataFrame([(simhash._signed(v), i) for i, v in enumerate(values)], "fp long, first long")
    found = [{i} for i in range(len(values))]
    for a, b in simhash.links(fps, distance).distinct().collect():
        assert (values[a] ^ values[b]).bit_count() <= distance
        joined = next(g for g in found if a in g) | next(g for g in found if b in g)
        found = [g for g in found if not g & joined] + [joined]
    assert len(found) == len(set(groups_by_brute_force(values, distance)))


def test_escapes_are_undone(spark):
    rng = random.Random(8)
    bits = [*chat.CONTROL, "\\", "<", "|im_end|>", "[", "INST]", "\n", "ä", "<\\</s>"]  # made-up control strings
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 8))) for _ in range(300)]
    turns = spark.createDataFrame([(i // 3, i % 3, ["user", "assistant", None][i % 3], t) for i, t in enumerate(texts)],
                                  "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(chat.linear_replies(turns))
    got = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                           chat.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).orderBy("conv_id").collect()
    assert [[t.text for t in r.turns] for r in got] == [texts[i:i + 3] for i in range(0, 300, 3)]
    assert [r.loss for r in got] == texts[1::3]


def test_best_branch_of_a_reply_tree(spark):
    # Made-up replies: 1 <- 2 <- 4 and 1 <- 3 <- 5; 6 and 7 answer each other.
    messages = spark.createDataFrame(
        [(1, 1, None, "user", "a", 0.0), (1, 2, 1, "assistant", "b", 1.0), (1, 3, 1, "assistant", "c", 5.0), (1, 4, 2, "user", "d", 1.0),
         (1, 5, 3, "user", "e", 0.5), (1, 6, 7, "user", "f", 9.0), (1, 7, 6, "user", "g", 9.0)],
        "conv_id long, message long, parent long, role string, text string, score double")
    paths = chat.best_paths(messages, branches=2)
    assert rows_of(paths, "branch", "depth", "message") == [(1, 1, 1), (1, 2, 3), (1, 3, 5), (2, 1, 1), (2, 2, 2), (2, 3, 4)]


def test_paths_of_deep_trees_match_a_walk(spark):
    rng = random.Random(3)
    parents = {("deep", i): i - 1 if i > 1 else None for i in range(1, 38)}
    parents |= {("wide", i): rng.randrange(max(1, i - 4), i) if i > 1 else None for i in range(1, 60)}
    parents |= {("circle", 1): 2, ("circle", 2): 1, ("circle", 3): 2, ("circle", 4): None, ("circle", 5): 99}
    score = {key: float(rng.randrange(5)) for key in parents}
    rows = [(*key, parent, score[key]) for key, parent in parents.items()]
    expected = {}
    for conv in ("deep", "wide", "circle"):
        paths = []
        for _, leaf in (k for k in parents if k[0] == conv and k[1] not in {p for (c, _), p in parents.items() if c == conv}):
            path, at = [], leaf
            while (conv, at) in parents and at not in path:
                path.append(at)
                at = parents[conv, at]
            if (conv, at) not in parents:  # no circle
                paths.append((-sum(score[conv, m] for m in path) / len(path), -len(path), leaf, path[::-1]))
        for branch, (*_, path) in enumerate(sorted(paths)[:3], 1):
            expected |= {(conv, branch, depth): m for depth, m in enumerate(path, 1)}
    messages = spark.createDataFrame(rows, "conv_id string, message long, parent long, score double")
    got = chat.best_paths(messages, branches=3).collect()
    assert len(got) == len(expected) and {(r.conv_id, r.branch, r.depth): r.message for r in got} == expected


def test_leaks_are_found_and_others_left_alone(spark):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]
    items = [" ".join(rng.choice(words) for _ in range(rng.randint(12, 60))) + ". " + " ".join(rng.choice(words) for _ in range(5)) for _ in range(60)]
    filler = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    texts = [f"{f} {items[i].upper()}, {f}" if i % 3 == 0 else f for i, f in enumerate(filler)] + [None, "", items[1][:40]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    assert rows_of(decontaminate.leaked_items(docs, bench), "doc_id", "item_id") == sorted([(i, i) for i in range(0, 60, 3)], key=str)
    assert decontaminate.leaked_items(docs, bench.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    bad = ["zugwark", "hexbolt", "vumpdrok", "qwyxling"]  # made-up insults
    texts = [" ".join(rng.choice(bad if i % 2 and rng.random() < 0.1 else plain) for _ in range(120)) for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([got[i].predicted == i % 2 for i in range(400, 600)]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values()) and got[900].score == got[901].score
    assert toxicity.fit_toxicity(docs, labels.limit(0)).weights == (0.0,)


def test_quality_learns_from_disagreeing_heuristics(spark):
    rng = random.Random(6)
    def prose():
        return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(60)) + "."
    texts = [prose() if i % 4 else " ".join(w + "$$$" for w in prose().split()) if i % 8 else "spam " * 60 for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None)], "doc_id long, text string")
    got = {r.doc_id: r.keep for r in quality.score_quality(docs, quality.fit_quality(docs)).collect()}
    assert np.mean([got[i] == bool(i % 4) for i in range(400)]) > 0.98 and not got[900]
    assert hashlib.sha256(b"").hexdigest() and quality.fit_quality(docs.limit(0)).sum() == 0


def test_quality_sample_is_drawn_from_rows_of_any_columns(spark):
    """A sample smaller than the table, where most rows are copies of one made-up text."""
    good = "The committee met on Tuesday to discuss the annual report, and it agreed that the figures were sound."
    rows = [(i, good if i % 4 else f"buy {i} now!!! $$$ " * 20, {"a": i}) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra map<string,int>")
    weights = quality.fit_quality(docs, sample_rows=100)
    kept = {r.doc_id: r.score for r in quality.score_quality(docs, weights).collect()}
    assert min(kept[i] for i in range(400) if i % 4) > max(kept[i] for i in range(0, 400, 4))
