"""The corpus operators applied to the tables of a folder, each with its production settings.

Every function takes the session and a folder that holds ``documents.parquet``
and the other tables, and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundqa.llm import (chat, decontaminate, mining, mixing, neighbours, packing, quality, runs, sharding, simhash,
                         substrings, toxicity, urls)

#: (host, path, verdict) of the rules that pages are judged by.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def held_out() -> F.Column:
    """Whether a document is kept out of every fit: a third of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The toxicity model of a folder's labelled documents, without those held out."""
    return toxicity.fit_toxicity(read(spark, root, "documents"), read(spark, root, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, and whether it was held out of the fit."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 20 words that occurred before are removed."""
    cleaned = substrings.remove_repeats(read(spark, root, "documents"), window=20)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each contaminated document contains."""
    return decontaminate.leaked_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal counts, with equal texts together."""
    return sharding.shard_documents(read(spark, root, "documents"), shards=40)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=3, distance=2)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A training schedule that gives large sources less than their share of all bytes, and small ones more."""
    return mixing.mix_sources(read(spark, root, "documents"), flatten=0.7)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read(spark, root, "pages"), rules)


def conversation_texts(turns: DataFrame) -> DataFrame:
    """What the training texts of (conv_id, turn, role, text) conversations hold when read back."""
    return chat.conversation_digests(chat.format_conversations(chat.linear_replies(turns)))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, root, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document's text is, and whether it is good enough to keep."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality.fit_quality(docs)).select("doc_id", "score", "keep")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096.

    ``tokenizer`` is the path of a definition file, by default word_bpe_49k.json
    in the folder that the environment names as TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read(spark, root, "documents").select("doc_id", "text"), path)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each of (doc_id, text), and digests of all its runs and of what is left without them."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    return runs.find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of (vec_id, embedding, label) vectors and its five best positives."""
    vectors = vectors.select("vec_id", "embedding", "label")
    return mining.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
