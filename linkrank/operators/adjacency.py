"""Adjacency rows: cleaning before ranking, degrees and graph profiles.

Ranking takes parsed rows ``(title, links)`` as given, except for one rule:
rows that are exactly equal count once, and a title still left with more than
one distinct row is *set aside* (its lines are not ranked, and the title only
survives as a link target). Every query below works on the kept rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _distinct_versions(parsed: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per ``keys + title``: one of its row values, and whether all its lines
    hold the same one. Lines are compared by two independent 64-bit hashes, so
    each list is carried once. One shuffle with map-side partial aggregation:
    a title repeated on a huge number of lines is combined before it moves."""
    hashes = F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
    hashed = parsed.select(*keys, "title", F.struct(*values).alias("_row"), hashes.alias("_hash"))
    same = [F.min(f"_hash.{h}") == F.max(f"_hash.{h}") for h in "ab"]
    return hashed.groupBy(*keys, "title").agg(F.any_value("_row").alias("_row"), (same[0] & same[1]).alias("_same"))


def clean_rows(parsed: DataFrame, keys: Sequence[str] = (), values: Sequence[str] = ("links",)) -> DataFrame:
    """Kept rows: one per title whose lines all parse to the same row.

    ``values`` are the row columns besides the title that make two rows equal
    (``links`` for adjacency, ``rank`` and ``links`` for saved states).
    """
    v = _distinct_versions(parsed, keys, values)
    return v.where("_same").select(*keys, "title", *[F.col("_row")[c].alias(c) for c in values])


def set_aside_titles(parsed: DataFrame, keys: Sequence[str] = (), values: Sequence[str] = ("links",)) -> DataFrame:
    """Titles with more than one distinct parsed row: ``n_lines`` lines in
    total and ``n_distinct`` distinct rows."""
    per_row = parsed.groupBy(*keys, "title", *values).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*keys, "title")
        .agg(F.sum("_n").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_distinct") > 1)
    )


def set_aside_lines(parsed: DataFrame, aside: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The parsed lines whose title is set aside, to be written apart."""
    return parsed.join(aside.select(*keys, "title"), [*keys, "title"], "left_semi")


def count_nodes(rows: DataFrame) -> DataFrame:
    """The page count ``N`` of the kept rows, one row ``num_nodes``."""
    return rows.agg(F.count(F.lit(1)).alias("num_nodes"))


def out_degree(rows: DataFrame) -> DataFrame:
    """Per row: number of list entries (repeats, self-links and '' count) and
    number of distinct entries."""
    return rows.select(
        "title",
        F.size("links").alias("out_degree"),
        F.size(F.array_distinct("links")).alias("distinct_targets"),
    )


def entries(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per list entry: ``(src, dst)``; repeats and self-links kept."""
    return rows.select(*keys, F.col("title").alias("src"), F.explode("links").alias("dst"))


def degree_table(rows: DataFrame) -> DataFrame:
    """Every vertex (row titles and all targets) with its degrees.

    Columns: ``title``, ``has_row``, ``out_degree`` (0 for a target without a
    row), ``in_entries`` (entries naming it, repeats and self-links counted)
    and ``in_sources`` (distinct other rows naming it).
    """
    e = entries(rows)
    incoming = e.groupBy(F.col("dst").alias("title")).agg(
        F.count(F.lit(1)).alias("in_entries"),
        F.count_distinct(F.when(F.col("src") != F.col("dst"), F.col("src"))).alias("in_sources"),
    )
    own = rows.select("title", F.lit(True).alias("has_row"), F.size("links").alias("out_degree"))
    return own.join(incoming, "title", "full").select(
        "title",
        F.coalesce("has_row", F.lit(False)).alias("has_row"),
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("in_entries", F.lit(0)).cast("bigint").alias("in_entries"),
        F.coalesce("in_sources", F.lit(0)).cast("bigint").alias("in_sources"),
    )


def in_degree(degrees: DataFrame) -> DataFrame:
    return degrees.select("title", "in_entries", "in_sources")


def dangling_pages(degrees: DataFrame) -> DataFrame:
    """Vertices with no list entries of their own: rows with an empty list
    (``has_row``) and targets without a row."""
    return degrees.where(F.col("out_degree") == 0).select("title", "has_row", "in_entries")


def undeclared_targets(degrees: DataFrame) -> DataFrame:
    """Targets without a kept row; ranking treats them as pages without links."""
    return degrees.where(~F.col("has_row")).select("title", "in_entries", "in_sources")


def orphan_pages(degrees: DataFrame) -> DataFrame:
    """Rows that no other row names; a page linking only to itself is one."""
    return degrees.where(F.col("has_row") & (F.col("in_sources") == 0)).select("title", "out_degree")


def in_degree_histogram(degrees: DataFrame) -> DataFrame:
    """How many vertices have each in-degree (distinct linking pages)."""
    return degrees.groupBy("in_sources").agg(F.count(F.lit(1)).alias("pages"))


def graph_summary(degrees: DataFrame) -> DataFrame:
    """One-row profile: rows, vertices, entries, dangling, no in-links,
    isolated, largest in-degree and out-degree."""
    has_row = F.col("has_row")
    no_in = F.col("in_sources") == 0
    return degrees.agg(
        F.count_if(has_row).alias("rows"),
        F.count(F.lit(1)).alias("vertices"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("entries"),
        F.count_if(F.col("out_degree") == 0).alias("dangling"),
        F.count_if(no_in).alias("no_in"),
        F.count_if(has_row & (F.col("out_degree") == 0) & no_in).alias("isolated"),
        F.max("in_sources").cast("bigint").alias("max_in"),
        F.max(F.when(has_row, F.col("out_degree"))).cast("bigint").alias("max_out"),
    )


def top_by(frame: DataFrame, value: str, k: int, position: str = "position") -> DataFrame:
    """The ``k`` rows with the largest ``value`` (ties by title ascending),
    numbered from 1. Each partition keeps only its own top ``k`` before the
    merge, so this stays cheap at any size."""
    from pyspark.sql import Window

    top = frame.orderBy(F.desc(value), F.asc("title")).limit(k)
    w = Window.orderBy(F.desc(value), F.asc("title"))
    return top.select(F.row_number().over(w).cast("int").alias(position), "title", value)
