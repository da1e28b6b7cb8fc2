"""URL verdicts from host and path rules, by hashed expressions.

A URL is expanded into expressions: each suffix of its host (``a.b.com``,
``b.com``, ``com``) with each prefix of its path that ends in a slash. Rules
and expressions meet in an equi-join on the first 32 bits of their SHA-256,
the full digests confirm the hit, and the longest rule wins. Only built-in
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import saved

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str = "url") -> Column:
    """From the first ``://`` to the next slash, ? or #, ASCII letters lower."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: str = "url") -> Column:
    """From the end of the host to the next ? or #."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def expressions(host: str, path: str, labels: int, slashes: int) -> Column:
    """Host suffixes of at most ``labels`` labels, each with the path's
    prefixes up to each of the first ``slashes`` slashes."""
    names = F.split(F.col(host), r"\.")
    steps = F.split(F.col(path), "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
        lambda n: F.array_join(F.slice(names, -n, n), "."),
    )
    prefixes = F.when(
        F.size(steps) > 1,
        F.transform(
            F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit(slashes))),
            lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/")),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` holds ``host``, ``path`` (starting and ending with a slash) and
    ``verdict``. A rule fits its host and all subdomains if the URL's path
    starts with the rule's path. The longest rule wins (host and path
    together; of equal ones, the alphabetically last verdict, so that
    ``block`` beats ``allow``). Without a rule, ``rule`` is null and the
    verdict is ``default``. A null URL, or one without ``://``, has an empty
    host and path and fits no rule. A rule whose path lacks a slash at either
    end stops the job. Columns of ``pages`` with the four names are replaced.
    """
    sound = F.col("path").startswith("/") & F.col("path").endswith("/")
    path = F.when(sound, F.col("path")).otherwise(F.raise_error(F.lit("a rule's path must start and end with a slash")))
    digest = F.sha2("rule", 256)
    known = rules.where(F.col("host") != "").select(
        F.concat(F.translate("host", UPPER, LOWER), path).alias("rule"),
        F.col("verdict").alias("rule_verdict"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.size(F.split("path", "/")).alias("steps"),
    )
    # longer expressions than the longest rule cannot match
    reach = known.agg(F.max("labels"), F.max("steps")).first()
    known = known.select("rule", "rule_verdict", digest.alias("digest")).withColumn("short", F.substring("digest", 1, 8))
    parts = pages.withColumns({"host": host_of(), "path": path_of()})
    urls = parts.select("host", "path").where("host <> ''").distinct()
    seen = (
        urls.select("host", "path", F.explode(expressions("host", "path", reach[0] or 1, (reach[1] or 2) - 1)).alias("seen"))
        .withColumn("seen_digest", F.sha2("seen", 256))
        .withColumn("short", F.substring("seen_digest", 1, 8))
    )
    best = F.max(F.struct(F.length("rule").alias("size"), "rule_verdict", "rule")).alias("best")
    found = seen.join(known, "short").where("digest = seen_digest").groupBy("host", "path").agg(best)
    # written and read back, so that Spark can split a URL that very many
    # pages share when it joins them
    found = saved(found.select("host", "path", "best.rule", F.col("best.rule_verdict").alias("verdict")), "url-verdicts")
    kept = parts.drop("rule", "verdict")
    return kept.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default))).select(
        *kept.columns, "rule", "verdict"
    )
