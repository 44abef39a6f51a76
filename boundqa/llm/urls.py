"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + F.lit(1)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Return page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url, ...).

    ``rules`` (host, path, verdict) fit their host and its subdomains where the
    path starts with the rule's.  The longest host and path together win; of
    equally long ones the longer host, and ``allow`` before ``block`` if one
    rule is given both ways.  URLs that no rule fits, null ones included, get
    the default verdict.

    Each distinct address is expanded into all its host suffixes with the path
    prefixes of the lengths that rules have.  Those meet the rules on a 32-bit
    hash prefix, and the whole SHA-256 digest confirms the match.
    """
    expression = F.concat_ws("\n", "rule_host", "rule_path")

    def hashed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("digest", F.sha2(expression, 256)).withColumn("prefix", F.substring("digest", 1, 8))

    known = hashed(rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"),
                                F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
                   .where("rule_host is not null").groupBy("rule_host", "rule_path").agg(F.min("verdict").alias("verdict")))
    # One number for each length that a rule's path has, however many rules there are.
    lengths = sorted(row[0] for row in known.select(F.length("rule_path")).distinct().collect())
    host, path = host_and_path(F.col("url"))
    addressed = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>")
    expanded = hashed(addressed.select("host", "path").distinct()
                      .select("host", "path", F.explode(suffixes).alias("rule_host"), F.lit(0).alias("_"))
                      .withColumn("rule_path", F.explode(F.array_compact(prefixes))))
    rule = F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
                    F.concat("rule_host", "rule_path").alias("rule"), "verdict")
    fitting = (expanded.join(known.select("prefix", F.col("digest").alias("rule_digest"), "verdict"), "prefix")
               .where("digest = rule_digest").groupBy("host", "path").agg(F.max(rule).alias("best")))
    return addressed.join(fitting, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
