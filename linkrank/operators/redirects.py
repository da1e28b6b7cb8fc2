"""Redirects: which titles are aliases, and which page each leads to.

A title is a redirect if all its rows name the same redirect target. Chains of
redirects are followed by doubling: every round each redirect takes over where
its target leads, so a chain of length ``n`` needs about ``log2(n)`` rounds.
What still leads to a redirect after that goes round in a circle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.links import normalize_title
from linkrank.operators import extraction as ex
from linkrank.session import scratch_path

_HOPS = "title STRING, target STRING"


def redirect_targets(pages: DataFrame) -> DataFrame:
    """``(title, target)`` per normalised title; ``target`` is null for a page."""
    named = ex.drop_untitled(pages).select(
        normalize_title("title").alias("title"),
        F.coalesce(normalize_title("redirect_title"), F.lit("")).alias("target"),
    )
    one = named.groupBy("title").agg(F.min("target").alias("target"), F.max("target").alias("_last"))
    same = (F.col("target") == F.col("_last")) & (F.col("target") != "")
    return one.select("title", F.when(same, F.col("target")).alias("target"))


def follow_redirects(titles: DataFrame) -> DataFrame:
    """``(title, target)`` of each redirect among ``titles``: the page at the
    end of its chain, or null if it ends at a missing title or never ends."""
    spark = titles.sparkSession
    base = scratch_path(spark, "redirects")

    def saved(hops: DataFrame, step: int) -> DataFrame:
        hops.write.parquet(f"{base}/step={step}")
        return spark.read.schema(_HOPS).parquet(f"{base}/step={step}")

    hops = saved(titles.where(F.col("target").isNotNull()).select("title", "target"), 0)
    for step in range(1, hops.count().bit_length() + 1):
        further = hops.select(F.col("title").alias("target"), F.col("target").alias("_next"))
        hops = saved(
            hops.join(further, "target", "left").select("title", F.coalesce("_next", "target").alias("target")), step
        )
    pages = titles.where(F.col("target").isNull()).select(F.col("title").alias("target"), F.lit(True).alias("_page"))
    return hops.join(pages, "target", "left").select("title", F.when(F.col("_page"), F.col("target")).alias("target"))


def redirected_link_graph(pages: DataFrame) -> DataFrame:
    """``(title, links)`` of the pages that are no redirects, with links to a
    redirect leading to its page. Links to no page and self-links are dropped."""
    spark = pages.sparkSession
    path = scratch_path(spark, "titles")
    redirect_targets(pages).write.parquet(path)
    titles = spark.read.schema(_HOPS).parquet(path)
    real = titles.where(F.col("target").isNull()).select("title")
    # where each title leads: a page to itself
    leads = real.select(F.col("title").alias("dst"), F.col("title").alias("_page")).unionByName(
        follow_redirects(titles).where(F.col("target").isNotNull()).select(
            F.col("title").alias("dst"), F.col("target").alias("_page")
        )
    )
    links = ex.distinct_links(ex.wikilink_occurrences(pages)).join(leads, "dst").select("src", F.col("_page").alias("dst"))
    links = ex.distinct_links(ex.drop_self_links(links)).join(
        real.withColumnRenamed("title", "src"), "src", "left_semi"
    )
    return ex.build_adjacency(ex.link_records(real, links))
