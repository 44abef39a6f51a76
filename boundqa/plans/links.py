"""URL jobs: final statuses, the URLs to probe, health and latency per host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boundqa.operators import links
from boundqa.plans.common import LOADED_MANIFEST_SQL, URL_STATUS_SQL, loaded_manifest, url_statuses
from boundqa.sources.tables import read_table


def url_status(spark: SparkSession, root: str) -> DataFrame:
    """Final HTTP status of each probed URL, following redirects from its latest probe."""
    return url_statuses(spark, root)


def urls_to_probe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct URLs the manifest rules need, so each is requested once."""
    return links.urls_to_probe(loaded_manifest(spark, root))


def link_health_by_host(spark: SparkSession, root: str) -> DataFrame:
    return links.link_health_by_host(url_statuses(spark, root))


def probe_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return links.probe_latency_quantiles(read_table(spark, root, "url_probes"))


def approx_distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct source and licence URLs per release (about 1% standard error)."""
    m = loaded_manifest(spark, root)
    return m.groupBy("release").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("source_url", 0.01).alias("source_urls"),
        F.approx_count_distinct("license_url", 0.01).alias("license_urls"),
    )


URL_STATUS_QUERY_SQL = f"""WITH {URL_STATUS_SQL.strip()}
SELECT url, status, hops, probed_at FROM url_status"""

URLS_TO_PROBE_SQL = f"""WITH {LOADED_MANIFEST_SQL},
u AS (SELECT release, row_id, license_url AS url, true AS lic, false AS src FROM loaded
      UNION ALL SELECT release, row_id, source_url, false, true FROM loaded)
SELECT url, bool_or(lic) AS as_license, bool_or(src) AS as_source,
       count(DISTINCT (release, row_id)) AS rows
FROM u WHERE url IS NOT NULL AND url <> '' GROUP BY url"""

LINK_HEALTH_BY_HOST_SQL = f"""WITH {URL_STATUS_SQL.strip()},
h AS (SELECT lower(regexp_extract(url, '^[hH][tT][tT][pP][sS]?://([^/?#:]*)', 1)) AS host, status
      FROM url_status WHERE regexp_matches(url, '^[hH][tT][tT][pP][sS]?://'))
SELECT host, count(*) AS urls, count(*) FILTER (status = 200) AS ok,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed
FROM h GROUP BY host"""
