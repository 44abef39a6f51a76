"""Structured Streaming jobs: URL statuses, per-release rule counts and release checks.

Each stream reads new files of a table folder, and ``foreachBatch`` merges a
micro-batch into state kept as versioned tables (``boundqa.streaming.store``)
named by the batch id.  The stream's checkpoint records progress; a batch
replayed after a restart finds its version committed and changes nothing, so
every row counts exactly once and late rows need no cut-off.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundqa.operators import links, manifest_rules as MR
from boundqa.plans.common import codes, listing
from boundqa.plans.runs import read_outcomes, run_attempt
from boundqa.session import materialize
from boundqa.sources import manifest as src
from boundqa.sources.tables import SCHEMAS
from boundqa.streaming import store

LATEST_SCHEMA = "url string, status int, location string, probed_at timestamp"
STATUS_SCHEMA = "url string, status int, hops int, probed_at timestamp"
COUNTS_SCHEMA = "release string, rows bigint, failing_rows bigint, passed boolean"


def merge_probes(spark: SparkSession, base: str, probes: DataFrame, version: int) -> bool:
    """Merge probe rows into the stored URL status as ``version``; False if already merged.

    The store keeps each URL's latest probe (status and redirect target) next to
    the resolved status.  A version holds the URLs whose latest probe changed,
    and the new status of these and of all that redirect to them; nothing else
    is written.  Late rows with an earlier time never win; repeats change
    nothing.  Both tables are committed on their own, so a replay after a stop
    between the two writes the missing one.
    """
    if store.is_committed(spark, f"{base}/status", version):
        return False
    if not store.is_committed(spark, f"{base}/latest", version):
        probes = materialize(probes.select("url", "status", "location", "probed_at"))
        before = store.current(spark, f"{base}/latest", LATEST_SCHEMA, "url", before=version)
        known = materialize(before.join(probes.select("url").distinct(), "url", "left_semi"))
        store.commit(links.latest_probes(known.unionByName(probes)).exceptAll(known), f"{base}/latest", version)
    changed = spark.read.schema(LATEST_SCHEMA).parquet(dict(store.committed_versions(spark, f"{base}/latest"))[version])
    merged = materialize(store.current(spark, f"{base}/latest", LATEST_SCHEMA, "url", before=version + 1))
    return store.commit(links.resolve_redirects(merged, links.led_by(merged, changed)), f"{base}/status", version)


def read_url_status(spark: SparkSession, base: str) -> DataFrame:
    return store.current(spark, f"{base}/status", STATUS_SCHEMA, "url")


def url_status_upsert(spark: SparkSession, base: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of probe rows into the status table stored under ``base``.

    The merge keeps each URL's latest probe, which is idempotent: merging the
    same batch again yields the same table.  New URLs are inserted, URLs with a
    later probe or a redirect target whose status changed are updated, all
    others keep their values.
    """
    versions = store.committed_versions(spark, f"{base}/latest")
    merge_probes(spark, base, batch, versions[-1][0] + 1 if versions else 0)
    return read_url_status(spark, base)


def stream_url_status(spark: SparkSession, source: str, base: str, checkpoint: str):
    """Start a stream that keeps ``base`` equal to url_status over all probes arrived so far."""
    probes = spark.readStream.schema(SCHEMAS["url_probes"]).parquet(source)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_probes(spark, base, batch, batch_id)

    return probes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()


#: Folders that stored manifest rows are dealt to by release.
BUCKETS = 256


def stream_rule_counts(spark: SparkSession, source: str, root: str, base: str, checkpoint: str):
    """Start a stream of manifest rows that keeps per-release rule counts under ``base``.

    Rows are appended to a row store, in folders by release.  The releases a
    batch touches are recounted over their stored rows, read from their folders
    alone, so a lower-sorting workbook that arrives later replaces the one seen
    before and repeated rows count once.
    """
    rows = spark.readStream.schema(SCHEMAS["manifests"]).parquet(source)

    def each(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(spark, f"{base}/counts", batch_id):
            return
        bucket = F.pmod(F.xxhash64("release"), F.lit(BUCKETS)).cast("int")
        store.commit(batch.withColumn("bucket", bucket), f"{base}/rows", batch_id, by=("bucket",))
        stored = [p for _, p in store.committed_versions(spark, f"{base}/rows")]
        touched = materialize(batch.select("release", bucket.alias("bucket")).distinct())
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        all_rows = spark.read.schema(SCHEMAS["manifests"] + ", bucket int").parquet(*stored)
        mine = all_rows.where(F.col("bucket").isin(buckets)).drop("bucket").join(touched.select("release"), "release", "left_semi")
        checked = MR.manifest_check(src.load_manifest(mine), codes(spark, root), listing(spark, root),
                                    _statuses(spark, root))
        store.commit(MR.release_rule_counts(checked).select("release", "rows", "failing_rows", "passed"),
                     f"{base}/counts", batch_id)

    return rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()


_STATUS_CACHE: dict = {}


def _statuses(spark: SparkSession, root: str) -> DataFrame:
    """URL statuses resolved once per application and root, reused by every micro-batch."""
    from boundqa.plans.common import url_statuses
    key = (spark.sparkContext.applicationId, root)
    if key not in _STATUS_CACHE:
        _STATUS_CACHE[key] = url_statuses(spark, root)
    return _STATUS_CACHE[key]


def read_rule_counts(spark: SparkSession, base: str) -> DataFrame:
    return store.current(spark, f"{base}/counts", COUNTS_SCHEMA, "release")


def stream_release_check(spark: SparkSession, source: str, root: str, base: str, checkpoint: str):
    """Start a stream of check requests; each run's outcome and report are committed once."""
    requests = spark.readStream.schema(SCHEMAS["release_requests"]).parquet(source)

    def each(batch: DataFrame, batch_id: int) -> None:
        done = read_outcomes(spark, base).select("run_id")
        todo = batch.join(done, "run_id", "left_anti")
        if todo.limit(1).count():
            run_attempt(spark, root, todo, base, f"batch{batch_id:012d}-{uuid.uuid4().hex}")

    return requests.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
