"""Pages to links to adjacency: the extraction half of the pipeline.

Input is a frame of pages with at least ``title`` and ``text``. Titles and
targets are normalised by turning spaces into ``_`` and nothing else. A page
with an empty or null title is dropped with its links; a page with empty or
null text is still a vertex. Links are cleaned of self-links, links to pages
that do not exist ("red links") and repeats. Pages that share a normalised
title merge into one vertex with the union of their links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.links import link_targets, normalize_title


def normalize_titles(df: DataFrame, *cols: str) -> DataFrame:
    """Turn every space into ``_`` in the given title columns."""
    return df.withColumns({c: normalize_title(c) for c in cols})


def drop_untitled(pages: DataFrame) -> DataFrame:
    """Drop pages whose title is null or empty, and with them their links."""
    return pages.where(F.col("title").isNotNull() & (F.col("title") != ""))


def pages_with_text(pages: DataFrame) -> DataFrame:
    """The pages to search for links; pages without text stay vertices."""
    return pages.where(F.col("text").isNotNull() & (F.col("text") != ""))


def extract_links(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per wikilink occurrence: ``src`` = normalised title, ``dst`` =
    normalised target, plus the ``keep`` columns of its page."""
    return pages.select(
        *keep,
        normalize_title("title").alias("src"),
        F.explode(link_targets("text")).alias("_target"),
    ).select(*keep, "src", normalize_title("_target").alias("dst"))


def wikilink_occurrences(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every link occurrence of titled pages with text; repeats are kept."""
    return extract_links(pages_with_text(drop_untitled(pages)), keep)


def page_titles(pages: DataFrame) -> DataFrame:
    """The normalised title of every titled page, repeats included."""
    return drop_untitled(pages).select(normalize_title("title").alias("title"))


def page_vertices(pages: DataFrame) -> DataFrame:
    """One row per distinct normalised title, pages without links included."""
    return page_titles(pages).distinct()


def drop_self_links(links: DataFrame) -> DataFrame:
    """Remove links from a page to itself."""
    return links.where(F.col("src") != F.col("dst"))


def distinct_links(links: DataFrame) -> DataFrame:
    """Each ``(src, dst)`` pair once (map-side partial aggregation first)."""
    return links.select("src", "dst").distinct()


def drop_red_links(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Semi-join: keep a link only if its target is a page.

    The vertices may hold repeats, and should come straight from their source
    (:func:`page_titles`): Spark splits a target that very many links name
    only if both sides reach the join right after their shuffle."""
    return links.join(vertices.select(F.col("title").alias("dst")), "dst", "left_semi").select("src", "dst")


def red_links(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Anti-join: the links whose target is not a page."""
    return links.join(vertices.select(F.col("title").alias("dst")), "dst", "left_anti")


def clean_links_of(occurrences: DataFrame, vertices: DataFrame) -> DataFrame:
    """Distinct links between existing pages, without self-links."""
    return distinct_links(drop_red_links(drop_self_links(occurrences), vertices))


def clean_links(pages: DataFrame) -> DataFrame:
    """Clean links of a frame of pages."""
    return clean_links_of(wikilink_occurrences(pages), page_titles(pages))


def link_records(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """UNION ALL of page records (``dst`` null) and link records, so pages
    without out-links reach the adjacency step."""
    return links.select("src", "dst").unionByName(
        vertices.select(F.col("title").alias("src"), F.lit(None).cast("string").alias("dst"))
    )


def build_adjacency(records: DataFrame) -> DataFrame:
    """Group link records by source: ``links`` = the non-null targets sorted
    ascending by code point, repeats kept; a page-only source gets ``[]``."""
    return records.groupBy(F.col("src").alias("title")).agg(
        F.sort_array(F.collect_list("dst")).alias("links")
    )


def build_link_graph(pages: DataFrame) -> DataFrame:
    """The whole extraction as one lazy plan: vertices and clean links of the
    pages, then one adjacency row per vertex with its sorted out-links."""
    return build_adjacency(link_records(page_vertices(pages), clean_links(pages)))


def backlinks_of(links: DataFrame) -> DataFrame:
    """What links here: per target, the sorted distinct sources and their count."""
    return (
        links.select("src", "dst")
        .distinct()
        .groupBy(F.col("dst").alias("title"))
        .agg(F.sort_array(F.collect_list("src")).alias("sources"))
        .withColumn("n_sources", F.size("sources").cast("bigint"))
    )


def red_link_targets_of(occurrences: DataFrame, vertices: DataFrame) -> DataFrame:
    """Wanted pages: targets that are not pages, with the number of distinct
    linking pages and of occurrences. Targets are counted first, so each
    enters the join once, however many links name it."""
    named = occurrences.groupBy("dst").agg(
        F.count_distinct("src").alias("sources"), F.count(F.lit(1)).alias("occurrences")
    )
    return red_links(named, vertices).withColumnRenamed("dst", "target")
