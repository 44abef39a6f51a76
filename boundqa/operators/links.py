"""URL statuses from the probe log, and the URL sets the manifest rules need."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundqa.functions.rules import MAX_REDIRECT_HOPS, REDIRECT_STATUSES, url_host
from boundqa.session import materialize


def latest_probes(probes: DataFrame) -> DataFrame:
    """Latest probe of each URL: greatest probed_at, then a non-null status, then the lowest.

    ``min_by`` over a struct key is a partial aggregate, so a URL probed very
    often (a licence URL shared by many rows) is combined map-side.
    """
    key = F.struct(
        (-F.unix_micros("probed_at")).alias("t"),
        F.col("status").isNull().alias("failed"),
        F.col("status").alias("s"),
        F.col("location").alias("l"),
    )
    best = F.min_by(F.struct("status", "location", "probed_at"), key)
    return (
        probes.groupBy("url").agg(best.alias("p"))
        .select("url", "p.status", "p.location", "p.probed_at")
    )


def led_by(latest: DataFrame, urls: DataFrame) -> DataFrame:
    """(url): the given ones and all whose redirects lead to one of them within the hop limit."""
    links = latest.where(F.col("status").isin(REDIRECT_STATUSES)).select("url", F.col("location").alias("target"))
    found = ahead = materialize(urls.select("url").distinct())
    for _ in range(MAX_REDIRECT_HOPS + 1):
        ahead = materialize(links.join(ahead.select(F.col("url").alias("target")), "target", "left_semi")
                            .select("url").distinct().join(found, "url", "left_anti"))
        if ahead.isEmpty():
            break
        found = materialize(found.unionByName(ahead))
    return found


def resolve_redirects(latest: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Follow redirects to a final status; more than ten hops or a loop gives null.

    With ``urls``, only these are resolved.

    Each round joins only the still-unresolved URLs to the latest-probe table
    and materialises what is left, so the work shrinks with every hop and the
    loop ends as soon as no URL is pending (at most ten rounds).
    """
    latest = materialize(latest)
    is_redirect = F.col("status").isin(REDIRECT_STATUSES) & F.col("location").isNotNull()
    step = latest.select(
        F.col("url").alias("target"),
        F.col("status").alias("t_status"),
        F.when(is_redirect, F.col("location")).alias("t_next"),
    )
    asked = latest if urls is None else latest.join(urls, "url", "left_semi")
    state = asked.select(
        "url", "probed_at",
        F.when(is_redirect, F.col("location")).alias("pending"),
        F.when(is_redirect, F.lit(None)).otherwise(F.col("status")).cast("int").alias("final"),
        F.when(is_redirect, 1).otherwise(0).alias("hops"),
    )
    parts = [state.filter(F.col("pending").isNull())]
    todo = materialize(state.filter(F.col("pending").isNotNull()))
    for _ in range(MAX_REDIRECT_HOPS):
        if todo.isEmpty():
            break
        nxt = todo.join(step, todo.pending == step.target, "left")
        parts.append(nxt.filter(F.col("t_next").isNull()).select(
            "url", "probed_at", F.lit(None).cast("string").alias("pending"),
            F.col("t_status").alias("final"), "hops"))
        todo = materialize(nxt.filter(F.col("t_next").isNotNull()).select(
            "url", "probed_at", F.col("t_next").alias("pending"),
            F.lit(None).cast("int").alias("final"), (F.col("hops") + 1).alias("hops")))
    # Whatever is still pending has gone past the hop limit (or loops): no status.
    parts.append(todo.withColumn("final", F.lit(None).cast("int")))
    done = reduce(DataFrame.unionByName, parts)
    return done.select("url", F.col("final").alias("status"), F.col("hops").cast("int").alias("hops"), "probed_at")


def url_status(probes: DataFrame) -> DataFrame:
    """One row per probed URL with its final status, redirect hops and latest probe time."""
    return resolve_redirects(latest_probes(probes))


def urls_to_probe(loaded: DataFrame) -> DataFrame:
    """Distinct non-empty licence and source URLs, with the columns they occur in."""
    pairs = loaded.select(
        "release", "row_id",
        F.explode(F.array(
            F.struct(F.col("license_url").alias("url"), F.lit(True).alias("lic"), F.lit(False).alias("src")),
            F.struct(F.col("source_url").alias("url"), F.lit(False).alias("lic"), F.lit(True).alias("src")),
        )).alias("u"),
    ).select("release", "row_id", "u.*").filter(F.col("url").isNotNull() & (F.col("url") != ""))
    per_row = pairs.groupBy("url", "release", "row_id").agg(
        F.bool_or("lic").alias("lic"), F.bool_or("src").alias("src"))
    return per_row.groupBy("url").agg(
        F.bool_or("lic").alias("as_license"),
        F.bool_or("src").alias("as_source"),
        F.count(F.lit(1)).alias("rows"),
    )


def link_health_by_host(status: DataFrame) -> DataFrame:
    ok = F.col("status").eqNullSafe(200)
    return (
        status.withColumn("host", url_host(F.col("url")))
        .filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("urls"),
            F.count(F.when(ok, 1)).alias("ok"),
            F.count(F.when(~ok, 1)).alias("failed"),
        )
    )


def probe_latency_quantiles(probes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p95 response time per host (rank error about 1/accuracy)."""
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy)
    return (
        probes.filter(F.col("elapsed_ms").isNotNull())
        .withColumn("host", url_host(F.col("url")))
        .filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("probes"), q.alias("q"))
        .select("host", "probes", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"))
    )
