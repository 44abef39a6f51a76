"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes the session, the documents its predecessor kept and the folder
of the input tables.  Its result is written as Parquet and read again by the
next one.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundqa.llm import decontaminate, mixing, queries, sharding, simhash, toxicity
from boundqa.session import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the threshold at which one clean document in fifty would go."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    marked = decontaminate.mark_leaks(rows, queries.read(spark, sf_dir, "benchmark"))
    return marked.where(F.size("leaks") == 0).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents so that small sources get more than their share of every prefix; theirs come repeatedly."""
    return mixing.order_by_mix(docs, flatten=0.7, repeat=True)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document its shard and slot; slots follow the order of the files that ``docs`` is read from."""
    order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        docs.select(*order)
    except AnalysisException:  # the rows come from no file
        order = None
    return sharding.shard_documents(docs, shards=40, order=order)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_copies), ("decontamination", drop_leaks),
          ("mixing", mix), ("sharding", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the shard and slot of each document that is left, once per repetition."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
