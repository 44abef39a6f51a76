"""Whole runs, resuming after a stop, upserts and streams, each against its batch result."""

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boundqa.plans import common, runs, verdicts
from boundqa.plans.manifest import RELEASE_RULE_COUNTS_SQL
from boundqa.sources.tables import SCHEMAS, read_table
from boundqa.streaming import jobs, store
from tests.compare import duck
from tests.conftest import data_dir

ROOT = "odd"


def _rows(df, key="run_id"):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: t[0])


@pytest.fixture(scope="module")
def fresh(spark):
    """release_check over the whole tables into a new folder, computed once for the module."""
    return _rows(runs.release_check(spark, data_dir(ROOT), tempfile.mkdtemp(prefix="boundqa-runs-")))


def test_release_check_counts(spark, fresh):
    root = data_dir(ROOT)
    got = {r[0]: r for r in fresh}
    requests = read_table(spark, root, "release_requests").collect()
    assert sorted(got) == sorted(r.run_id for r in requests)
    counts = {r[0]: r for r in duck(root).sql(RELEASE_RULE_COUNTS_SQL).fetchall()}
    checks = verdicts.archive_checks(spark, root).groupBy("release").agg(
        F.count(F.when(F.size("errors") > 0, 1)).alias("e"),
        F.count(F.when(F.col("warning").isNotNull(), 1)).alias("w")).collect()
    arch = {r.release: (r.e, r.w) for r in checks}
    files = {r.release for r in read_table(spark, root, "release_files").filter("NOT is_dir").collect()}
    for req in requests:
        _, release, checked, rows, failing, passed, errors, warnings = got[req.run_id]
        expected_checked = req.release in counts and req.release in files
        assert checked == expected_checked
        if not expected_checked:
            assert (rows, failing, passed, errors, warnings) == (None,) * 5
            continue
        assert (rows, failing) == (counts[req.release][1], counts[req.release][10])
        assert passed == (counts[req.release][11] if req.check_meta else None)
        if req.check_boundary:
            assert (errors, warnings) == arch[req.release]
        else:
            assert errors is None and warnings is None


def test_resume_finishes_only_missing_runs(spark, scratch, fresh):
    root = data_dir(ROOT)
    base = os.path.join(scratch, "resume")
    requests = read_table(spark, root, "release_requests")
    runs.run_attempt(spark, root, requests.orderBy("run_id").limit(1), base, "first")
    # Made up for the test: wrong outcome rows of a stopped attempt, written without _SUCCESS.
    stopped = spark.createDataFrame([(r[0], r[1], True, -1, -1, False, -1, -1) for r in fresh], runs.OUTCOME_SCHEMA)
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        stopped.write.parquet(os.path.join(base, "outcomes", "attempt=stopped"))
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert len(runs.committed_attempts(spark, base)) == 1
    resumed = _rows(runs.resume_release_checks(spark, root, base))
    assert resumed == fresh
    attempts = runs.committed_attempts(spark, base)
    assert _rows(runs.resume_release_checks(spark, root, base)) == fresh
    assert runs.committed_attempts(spark, base) == attempts
    report = verdicts.read_report(spark, runs.committed_reports(spark, base))
    checked = {r[0] for r in resumed if r[2]}
    assert {r.run_id for r in report.select("run_id").distinct().collect()} == checked


def test_a_stop_repeats_only_unfinished_groups(spark, scratch, monkeypatch):
    # Made up for the test: seven requests and a check that writes bare outcomes and ends early once.
    requests = spark.createDataFrame([(i, f"r{i // 2}", None, True, True, False) for i in range(7)], SCHEMAS["release_requests"])
    requests.write.parquet(f"{scratch}/release_requests.parquet")
    groups = []

    def attempt(spark, root, asked, base, name, statuses, names):
        if len(groups) == 2:
            groups.append("stopped")
            raise RuntimeError("stopped")
        groups.append(sorted(r.run_id for r in asked.collect()))
        rows = [(i, "r", False, None, None, None, None, None) for i in groups[-1]]
        spark.createDataFrame(rows, runs.OUTCOME_SCHEMA).write.parquet(f"{base}/outcomes/attempt={name}")

    monkeypatch.setattr(runs, "run_attempt", attempt)
    monkeypatch.setattr(runs, "url_statuses", lambda spark, root: None)
    with pytest.raises(RuntimeError):
        runs.release_check(spark, scratch, f"{scratch}/out", releases=1)
    assert sorted(r.run_id for r in runs.release_check(spark, scratch, f"{scratch}/out", releases=1).collect()) == list(range(7))
    written = [g for g in groups if g != "stopped"]
    assert len(written) == 4 and sorted(sum(written, [])) == list(range(7))


def _split(spark, root, table, scratch, parts=3):
    """Write a table as several files, to feed a file stream."""
    folder = os.path.join(scratch, f"src-{table}")
    os.makedirs(folder)
    t = pq.read_table(os.path.join(root, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def test_upsert_and_stream_equal_batch_url_status(spark, scratch):
    root = data_dir(ROOT)
    batch = sorted(tuple(r) for r in common.url_statuses(spark, root).collect())
    probes = read_table(spark, root, "url_probes")
    cut = probes.select(F.percentile_approx(F.unix_micros("probed_at"), 0.5)).first()[0]
    base = os.path.join(scratch, "upsert")
    jobs.url_status_upsert(spark, base, probes.filter(F.unix_micros("probed_at") >= cut))
    jobs.url_status_upsert(spark, base, probes.filter(F.unix_micros("probed_at") < cut))
    assert sorted(tuple(r) for r in jobs.read_url_status(spark, base).collect()) == batch
    again = jobs.url_status_upsert(spark, base, probes.filter(F.unix_micros("probed_at") < cut))
    assert sorted(tuple(r) for r in again.collect()) == batch

    source = _split(spark, root, "url_probes", scratch)
    sbase, ckpt = os.path.join(scratch, "sstatus"), os.path.join(scratch, "sckpt")
    jobs.stream_url_status(spark, source, sbase, ckpt).awaitTermination()
    jobs.stream_url_status(spark, source, sbase, ckpt).awaitTermination()
    assert sorted(tuple(r) for r in jobs.read_url_status(spark, sbase).collect()) == batch


def test_stream_rule_counts_and_release_check(spark, scratch, fresh):
    root = data_dir(ROOT)
    source = _split(spark, root, "manifests", scratch)
    base, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "cckpt")
    jobs.stream_rule_counts(spark, source, root, base, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_rule_counts(spark, base).collect())
    expected = sorted((r[0], r[1], r[10], r[11]) for r in duck(root).sql(RELEASE_RULE_COUNTS_SQL).fetchall())
    assert got == expected

    reqs = _split(spark, root, "release_requests", scratch, parts=2)
    rbase, rckpt = os.path.join(scratch, "sruns"), os.path.join(scratch, "rckpt")
    jobs.stream_release_check(spark, reqs, root, rbase, rckpt).awaitTermination()
    jobs.stream_release_check(spark, reqs, root, rbase, rckpt).awaitTermination()
    assert _rows(runs.read_outcomes(spark, rbase)) == fresh


def test_url_statuses_survive_a_stop_between_their_two_tables(spark, scratch):
    probes = spark.createDataFrame([("http://a.example", 200, None)], "url string, status int, location string") \
        .withColumn("probed_at", F.lit("2024-01-01").cast("timestamp"))
    store.commit(probes, f"{scratch}/latest", 0)  # as if the job had ended here
    assert jobs.merge_probes(spark, scratch, probes, 0)
    assert [r.status for r in jobs.read_url_status(spark, scratch).collect()] == [200]
    assert not jobs.merge_probes(spark, scratch, probes, 0)


def test_an_upsert_writes_only_what_leads_to_a_changed_url(spark, scratch):
    schema = "url string, status int, location string, probed_at timestamp"
    first, later = datetime(2024, 1, 1), datetime(2024, 1, 2)
    chain = [("a", 301, "b", first), ("b", 302, "c", first), ("c", 200, None, first), ("d", 301, "a", first), ("e", 200, None, first)]
    jobs.url_status_upsert(spark, scratch, spark.createDataFrame(chain, schema))
    change = spark.createDataFrame([("b", 404, None, later), ("e", 200, None, first)], schema)
    got = {r.url: (r.status, r.hops) for r in jobs.url_status_upsert(spark, scratch, change).collect()}
    assert got == {"a": (404, 1), "b": (404, 0), "c": (200, 0), "d": (404, 2), "e": (200, 0)}
    written = [spark.read.parquet(path) for _, path in store.committed_versions(spark, f"{scratch}/status")]
    assert sorted(r.url for r in written[1].collect()) == ["a", "b", "d"]
