"""Sharding, mixing, URL rules and vector search on small made-up rows."""
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from boundqa.llm import mixing, neighbours, sharding, urls


def test_shards_are_even_and_keep_groups_together(spark):
    texts = ["big"] * 300 + [f"pair {i // 2}" for i in range(200)] + [f"own {i}" for i in range(520)] + [None, "", "own 1"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "x")], "doc_id long, text string")
    rows = sharding.shard_documents(docs, shards=10).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[r.size, r.text_crc32].add(r.shard)
    assert len(rows) == len(texts) + 1 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in shards.values()) <= 3
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_groups_that_fit_are_never_cut(spark):
    for sizes, shards in (([8] * 120, 40), ([24] * 20 + [12] * 40, 40), ([60, 40, 30, 70, 55, 45, 1, 99], 4)):
        texts = [i for i, n in enumerate(sizes) for _ in range(n)]
        random.Random(5).shuffle(texts)
        docs = spark.createDataFrame([(i, f"text {t:03}") for i, t in enumerate(texts)], "doc_id long, text string")
        held = defaultdict(set)
        for r in sharding.shard_documents(docs, shards=shards).collect():
            held[texts[r.doc_id]].add(r.shard)
        assert all(len(found) == 1 for found in held.values())


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    extra = ["score", "predicted", "leaks", "_at", "_own", "row", "own", "unit", "slot"]
    docs = spark.createDataFrame([(i, f"text number {i} of some words", "en", "s", 9, *extra) for i in range(30)],
                                 "doc_id long, text string, lang string, source string, n_chars int, "
                                 + ", ".join(f"{c} string" for c in extra))
    docs.limit(0).select("doc_id", F.lit(0).alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "Question: what is it? Answer: nothing of the kind at all")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and all(r[c] == c for r in kept.collect() for c in extra), name


def test_groups_stay_together_when_every_document_has_copies(spark):
    for sizes, most in (([2] * 500, 0), ([3] * 330 + [5] * 2, 3), ([2, 3, 7, 20] * 31 + [8], 9)):
        texts = [i for i, n in enumerate(sizes) for _ in range(n)]
        random.Random(3).shuffle(texts)
        docs = spark.createDataFrame([(i, f"text {t:03}") for i, t in enumerate(texts)], "doc_id long, text string")
        shards, held = defaultdict(set), Counter()
        for r in sharding.shard_documents(docs, shards=10).collect():
            shards[texts[r.doc_id]].add(r.shard)
            held[r.shard] += 1
        assert sum(held.values()) == len(texts) and len(held) == 10 and max(held.values()) - min(held.values()) <= 1
        assert sum(len(s) > 1 for s in shards.values()) <= most


def test_every_prefix_of_the_mix_is_within_one_block(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, rng.choice("aaaab") if i % 9 else None, "x" * 99) for i in range(3000)],
                                 "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 3.0), ("b", 5.0), (None, 2.0)], "source string, weight double")
    rows = mixing.mix_sources(docs, weights, block_bytes=1000, period=100).collect()
    assert len({r.doc_id for r in rows}) == 3000
    owner = {r.slot: r.source for r in rows}
    assert sorted(owner) == list(range(len(owner)))
    taken = Counter()
    for slot in range(len(owner)):
        taken[owner[slot]] += 1
        assert all(abs(taken[s] - (slot + 1) * w) < 1 for s, w in (("a", 0.3), ("b", 0.5), (None, 0.2)))
    assert sorted(r.doc_id for r in mixing.order_by_mix(docs, 1000).collect()) == list(range(3000))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_more_sources_than_slots_in_a_period(spark):
    owners = ["large"] * 150 + [f"host {i}" for i in range(300)]
    docs = spark.createDataFrame([(i, s, "x" * 99) for i, s in enumerate(owners)], "doc_id long, source string, text string")
    rows = mixing.mix_sources(docs, flatten=1.0, block_bytes=100, period=100, repeat=False).collect()
    assert sorted(r.doc_id for r in rows) == list(range(450))
    assert len({r.slot for r in rows}) == 450 and max(r.slot for r in rows) < 900
    large = sorted(r.slot for r in rows if r.source == "large")
    assert all(abs(n - slot / 3) < 1 + slot / 100 for n, slot in enumerate(large))


def test_the_pipeline_gives_small_sources_more_than_their_share(spark):
    docs = spark.createDataFrame([(i, "small" if i < 4 else "large", "x" * 65_535) for i in range(44)],
                                 "doc_id long, source string, text string")
    rows = corpus_pipeline.mix(spark, docs, "").select("doc_id", "source").collect()
    assert {r.doc_id for r in rows} == set(range(44))
    share = 4 ** 0.7 / (4 ** 0.7 + 40 ** 0.7)
    small = 0
    for n, row in enumerate(rows, 1):
        small += row.source == "small"
        assert abs(small - n * share) < 1.1


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")],
                                  "host string, path string, verdict string")
    cases = {"http://A.Example.ORG/es/1?x": ("example.org/es/", "block"), "https://example.org/en/17#a": ("example.org/en/1", "block"),
             "http://notexample.org/es/": ("org/", "allow"), "http://example.org": (None, "allow"), "x://b.org/?http://c": ("org/", "allow"),
             "example.org/es/": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "http://org:80/": (None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*cases, *cases])], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate([*cases.values()] * 2))
    assert urls.judge_urls(pages, rules.limit(0)).where("rule is null").count() == len(got)


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PIECE", 100)
    rng = np.random.default_rng(9)
    x = (rng.standard_normal((20, 16))[rng.integers(0, 20, 1500)] * 2 + rng.standard_normal((1500, 16))).round(3)
    x[100:400] = x[100]  # one vector that a fifth of the rows share
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (2004, [None] * 16)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        scores = (x * x[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(got[q]) & set(np.lexsort([np.arange(1500), -scores])[:10].tolist()))
    assert len(got) == 75 and all(len(v) == 10 for v in got.values()) and hits / 750 > 0.9
