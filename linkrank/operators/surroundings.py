"""How pages lie in the link graph: their neighbours, triangles and cores, what
can be reached from them and back, and how they score as hubs and authorities.

All functions take adjacency rows ``(title, links)`` with unique titles. Targets
without a row of their own are pages without links.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.adjacency import entries
from linkrank.operators.saving import saved
from linkrank.session import layout_partitions, shuffling_into

# Buckets of a distinct-count sketch, as a power of 2: about 2.3 % standard error.
SKETCH = 11

# Pages that are few enough to be sent to every task.
FEW_PAGES = 100_000


def all_titles(rows: DataFrame) -> DataFrame:
    """Every page: row titles and all targets."""
    return rows.select("title").union(rows.select(F.explode("links").alias("title"))).distinct()


def numbered_links(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(title, id)`` of every page, and ``(src, dst)`` of every list entry in
    these numbers, which take far less room than titles when links are followed
    many times."""
    titles = saved(all_titles(rows).withColumn("id", F.monotonically_increasing_id()), "numbered-pages")
    lists = rows.join(titles, "title").select(F.col("id").alias("src"), F.explode("links").alias("title"))
    return titles, saved(lists.join(titles, "title").select("src", F.col("id").alias("dst")), "numbered-links")


@contextmanager
def laid_out(links: DataFrame, *ends: str) -> Iterator[list[DataFrame]]:
    """``links`` held ready by each of the columns ``ends``: inside this context a
    join on that column moves only the other side."""
    spark = links.sparkSession
    parts = layout_partitions(spark, links.count())
    held = [links.repartition(parts, end).sortWithinPartitions(end).persist(StorageLevel.MEMORY_AND_DISK) for end in ends]
    try:
        with shuffling_into(spark, parts):
            yield held
    finally:
        for df in held:
            df.unpersist()


def neighbour_pairs(rows: DataFrame) -> DataFrame:
    """``(a, b)`` in both directions for each two pages of which one links to
    the other; direction, repeats and self-links don't matter."""
    links = entries(rows).where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    pairs = links.distinct()
    return pairs.union(pairs.select("b", "a"))


def page_triangles(rows: DataFrame) -> DataFrame:
    """Per page its neighbours, and how many pairs of them are neighbours too.

    Each pair is kept at the page with fewer neighbours. No page keeps more than
    about the square root of twice all pairs, however many link to it, so the
    pairs of kept neighbours stay few. One that is itself a pair closes a triangle.
    """
    pairs = saved(neighbour_pairs(rows), "neighbours")
    sizes = saved(pairs.groupBy(F.col("a").alias("title")).agg(F.count(F.lit(1)).alias("neighbours")), "neighbour-counts")
    size_a = sizes.select(F.col("title").alias("a"), F.col("neighbours").alias("size_a"))
    size_b = sizes.select(F.col("title").alias("b"), F.col("neighbours").alias("size_b"))
    rank_a, rank_b = (F.struct(F.col(f"size_{x}").alias("size"), F.col(x).alias("title")) for x in "ab")
    kept = pairs.where("a < b").join(size_a, "a").join(size_b, "b")
    kept = kept.select(F.least(rank_a, rank_b)["title"].alias("low"), F.greatest(rank_a, rank_b).alias("rank"))
    kept = saved(kept.select("low", F.col("rank.title").alias("high"), "rank"), "kept-neighbours")
    two = kept.alias("x").join(kept.alias("y"), F.col("x.low") == F.col("y.low")).where("x.rank < y.rank")
    two = two.select(F.col("x.low").alias("corner"), F.col("x.high").alias("low"), F.col("y.high").alias("high"))
    closed = two.join(kept.select("low", "high"), ["low", "high"])
    corners = closed.select(F.explode(F.array("corner", "low", "high")).alias("title"))
    found = corners.groupBy("title").agg(F.count(F.lit(1)).alias("triangles"))
    every = all_titles(rows).join(sizes, "title", "left").join(found, "title", "left")
    every = every.select("title", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("neighbours", "triangles")])
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return every.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / possible))


def core_pages(rows: DataFrame) -> DataFrame:
    """Per page its neighbours and its core: the greatest k for which it lies in
    a set of pages that all have k neighbours within the set.

    Every page starts with its number of neighbours and takes, again and again,
    the greatest k for which k neighbours stand at k or more. What no longer
    changes is the core. Only pages with a neighbour that has just fallen below
    them are looked at again.
    """
    titles, links = numbered_links(rows)
    links = links.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    links = saved(links, "neighbours")
    down = F.expr("array_sort(collect_list(struct(at, n)), (x, y) -> CAST(signum(y.at - x.at) AS INT))")
    # neighbours at x.at or more number state.n + x.n, so that k can be the less of both
    best = F.expr("aggregate(down, struct(0L AS n, 0L AS k), (s, x) -> struct(s.n + x.n AS n, greatest(s.k, least(s.n + x.n, x.at)) AS k)).k")
    with laid_out(links.union(links.select("b", "a")), "a") as (pairs,):
        sizes = saved(pairs.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("neighbours")), "neighbour-counts")
        cores = sizes.select("id", F.col("neighbours").alias("core"))
        open_pages = cores.toDF("b", "own")
        while True:
            theirs = pairs.join(cores.toDF("a", "theirs"), "a").join(open_pages, "b")
            at = theirs.groupBy("b", "own", F.least("theirs", "own").alias("at")).agg(F.count(F.lit(1)).alias("n"))
            after = at.groupBy("b", "own").agg(down.alias("down")).select(F.col("b").alias("id"), best.alias("fallen"), "own")
            fell = saved(after.where("fallen < own").select("id", "fallen"), "fallen-cores")
            if fell.isEmpty():
                break
            cores = saved(cores.join(fell, "id", "left").select("id", F.coalesce("fallen", "core").alias("core")), "cores")
            near = pairs.join(fell.toDF("a", "fallen"), "a").groupBy("b").agg(F.min("fallen").alias("fallen"))
            open_pages = saved(near.join(cores.toDF("b", "own"), "b").where("fallen < own").select("b", "own"), "open-pages")
            if open_pages.count() <= FEW_PAGES:
                open_pages = F.broadcast(open_pages)
    every = titles.join(sizes, "id", "left").join(cores, "id", "left")
    return every.select(
        "title", F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"), F.coalesce("core", F.lit(0)).cast("int").alias("core")
    )


def pages_within_clicks(rows: DataFrame, clicks: int = 3) -> DataFrame:
    """Per page about how many pages at most ``clicks`` links lead to, itself
    included. Each page holds a sketch of the pages it reaches and merges those
    of its targets once per click."""
    own = all_titles(rows).groupBy("title").agg(F.hll_sketch_agg(F.xxhash64("title"), SKETCH).alias("reached"))
    own = saved(own, "own-sketches")
    links = saved(entries(rows).where("src <> dst").distinct(), "links")
    reached = own
    for _ in range(clicks):
        further = links.join(reached.withColumnRenamed("title", "dst"), "dst").select(F.col("src").alias("title"), "reached")
        reached = saved(own.union(further).groupBy("title").agg(F.hll_union_agg("reached").alias("reached")), "reached-pages")
    return reached.select("title", F.hll_sketch_estimate("reached").alias("pages"))


def _least_leading(links: DataFrame, src: str, dst: str) -> DataFrame:
    """``(id, least)``: the smallest number of a page from which ``links``, laid
    out by ``src``, lead to each page, itself included.

    Every page passes on the smallest number that it knows, once it has changed,
    and also takes what the page of that number knows: long paths need far fewer
    steps than links.
    """
    pages = links.select(src).union(links.select(dst)).distinct().toDF("id")
    least = saved(pages.select("id", F.col("id").alias("least"), F.lit(True).alias("fell")), "least-numbers")
    while True:
        given = links.join(least.where("fell").select(F.col("id").alias(src), "least"), src)
        given = given.groupBy(F.col(dst).alias("id")).agg(F.min("least").alias("given"))
        known = least.join(given, "id", "left").select("id", F.col("least").alias("own"), F.least("least", "given").alias("least"))
        further = known.join(least.select(F.col("id").alias("least"), F.col("least").alias("further")), "least")
        least = saved(further.select("id", F.col("further").alias("least"), (F.col("further") < F.col("own")).alias("fell")), "least-numbers")
        if least.where("fell").isEmpty():
            return least.select("id", "least")


def mutual_reach_groups(rows: DataFrame) -> DataFrame:
    """Per page its group of pages that all reach each other by links: the
    group's smallest title and its number of pages.

    Each round finds the smallest number of a page that leads to a page and the
    smallest that it leads to. If both are the same, that number names the page's
    group. Pages of one group agree in both, so links between pages that don't are
    dropped, and the next round works on the few links left. The most linked page
    gets the smallest number: the large group around it is found at once.
    """
    titles, links = numbered_links(rows)
    hub = links.groupBy("dst").agg(F.count(F.lit(1)).alias("times")).orderBy(F.desc("times")).first()
    number = {c: F.when(F.col(c) == F.lit(hub and hub["dst"]), F.lit(-1)).otherwise(F.col(c)).alias(c) for c in ("id", "src", "dst")}
    titles, links = titles.select("title", number["id"]), links.where("src <> dst").select(number["src"], number["dst"])
    groups = links.toDF("id", "group").limit(0)
    while not links.isEmpty():
        with laid_out(links, "src", "dst") as (by_src, by_dst):
            before = _least_leading(by_src, "src", "dst").withColumnRenamed("least", "before")
            after = _least_leading(by_dst, "dst", "src").withColumnRenamed("least", "after")
            ends = saved(before.join(after, "id").select("id", F.struct("before", "after").alias("ends")), "reached-ends")
            groups = groups.union(ends.where("ends.before = ends.after").select("id", "ends.before"))
            open_ends = ends.where("ends.before <> ends.after")
            left = by_src.join(open_ends.toDF("src", "src_ends"), "src").join(open_ends.toDF("dst", "dst_ends"), "dst")
            links = saved(left.where("src_ends = dst_ends").select("src", "dst"), "links")
    every = titles.join(groups, "id", "left")
    every = saved(every.select("title", F.coalesce("group", "id").alias("group")), "reach-groups")
    named = every.groupBy("group").agg(F.min("title").alias("group_title"), F.count(F.lit(1)).alias("pages"))
    return every.join(named, "group").select("title", "group_title", "pages")


def hubs_and_authorities(rows: DataFrame, rounds: int = 8) -> DataFrame:
    """Per page its score as a hub, which links to good authorities, and as an
    authority, which good hubs link to. Both start at 1 and are brought to a
    length of 1 after each half round. Repeated links and self-links count."""
    titles, links = numbered_links(rows)

    def half(links: DataFrame, scores: DataFrame, giver: str, taker: str) -> DataFrame:
        given = links.join(scores.withColumnRenamed("id", giver), giver)
        found = saved(given.groupBy(F.col(taker).alias("id")).agg(F.sum("score").alias("score")), "scores")
        length = found.agg(F.sqrt(F.sum(F.col("score") * F.col("score")))).first()[0]
        return found.withColumn("score", F.col("score") / F.lit(length))

    hubs = titles.select("id", F.lit(1.0).alias("score"))
    with laid_out(links, "src", "dst") as (by_src, by_dst):
        for _ in range(rounds):
            authorities = half(by_src, hubs, "src", "dst")
            hubs = half(by_dst, authorities, "dst", "src")
    every = titles.join(hubs.withColumnRenamed("score", "hub"), "id", "left")
    every = every.join(authorities.withColumnRenamed("score", "authority"), "id", "left")
    return every.select("title", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("hub", "authority")])
