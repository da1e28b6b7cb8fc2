"""Pages that belong together: those with mostly the same linking pages, and
titles that a broken link misses by one typing slip."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.adjacency import entries
from linkrank.operators.saving import saved

# Pages with at most FEW linkers are compared by the linkers themselves, others by
# bands of least hashes of their linkers: two pages that share half of them meet in
# at least one band with a probability of 0.998.
FEW = 8
BANDS, ROWS = 47, 3


def related_pages(rows: DataFrame, similarity: float = 0.5, linkers: int = 2) -> DataFrame:
    """Pairs of pages, each with at least ``linkers`` other pages linking to it,
    that share at least ``similarity`` of all pages linking to either."""
    others = F.array_except("links", F.array("title"))
    links = rows.select(F.monotonically_increasing_id().alias("linker"), others.alias("others"))
    links = saved(links.select("linker", F.size("others").alias("reach"), F.explode("others").alias("title")), "links")
    sizes = links.groupBy("title").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= linkers)
    # merged, so that the links of a page are written together and combine early below
    links = saved(links.join(saved(sizes, "linker-counts").hint("merge"), "title"), "counted-links")
    found = _related_by_linkers(links, similarity, linkers).union(_related_by_hashes(links, similarity))
    return found.select(
        F.least("a.title", "b.title").alias("title_a"),
        F.greatest("a.title", "b.title").alias("title_b"),
        "shared",
        _similarity("a.size", "b.size").alias("similarity"),
    )


def _similarity(size_a: str, size_b: str) -> Column:
    return F.col("shared") / (F.col(size_a) + F.col(size_b) - F.col("shared"))


def _related_by_linkers(links: DataFrame, similarity: float, linkers: int) -> DataFrame:
    """``(a, b, shared)`` for all related pages of which one has at most ``FEW`` linkers.

    Linkers are ordered by the length of their lists. Related pages share so many
    that the first two they share (one, if one can be enough) are never among the
    last of either page. They meet by these two: few pages share two linkers with
    short lists, while very many share one.
    """
    meet = min(2, math.ceil(2 * linkers * similarity / (1 + similarity)))
    pages = links.where(F.col("size") <= FEW / similarity).groupBy("title", "size")
    pages = pages.agg(F.sort_array(F.collect_list(F.struct("reach", "linker")))["linker"].alias("linkers"))
    least = F.greatest(F.lit(meet), F.ceil(F.col("size") * similarity))
    first = pages.withColumn("first", F.slice("linkers", F.lit(1), (F.col("size") - least + meet).cast("int")))
    keys = "transform(first, x -> array(x))"
    if meet == 2:
        keys = "flatten(transform(first, (x, i) -> transform(slice(first, i + 2, size(first)), y -> array(x, y))))"
    keyed = first.select(F.struct("size", "title").alias("page"), "linkers", F.explode(F.expr(keys)).alias("key"))
    pairs = keyed.alias("x").join(keyed.alias("y").hint("merge"), F.col("x.key") == F.col("y.key"))
    pairs = pairs.where((F.col("x.page") < F.col("y.page")) & (F.col("x.page.size") <= FEW) & (F.col("x.page.size") >= similarity * F.col("y.page.size")))
    both = F.array_intersect("x.linkers", "y.linkers")
    # a pair that meets by several keys counts where it meets first
    pairs = pairs.where(F.slice(both, 1, meet) == F.col("x.key"))
    pairs = pairs.select(F.col("x.page").alias("a"), F.col("y.page").alias("b"), F.size(both).cast("bigint").alias("shared"))
    return pairs.where(_similarity("a.size", "b.size") >= similarity)


def _related_by_hashes(links: DataFrame, similarity: float) -> DataFrame:
    """``(a, b, shared)`` for related pages that both have more than ``FEW`` linkers.

    Pairs that agree in a band of least hashes are candidates; for each, the
    linkers of the page that has fewer are looked up among those of the other.
    """
    links = links.where(F.col("size") > FEW)
    hashes = [F.min(F.xxhash64(F.lit(i), "linker")).alias(f"h{i}") for i in range(BANDS * ROWS)]
    pages = links.groupBy("title", "size").agg(*hashes)
    bands = [F.xxhash64(F.lit(i), *[f"h{i * ROWS + j}" for j in range(ROWS)]) for i in range(BANDS)]
    banded = saved(pages.select(F.struct("size", "title").alias("page"), F.explode(F.array(*bands)).alias("band")), "bands")
    pairs = banded.alias("x").join(banded.alias("y").hint("merge"), F.col("x.band") == F.col("y.band"))
    pairs = pairs.where((F.col("x.page") < F.col("y.page")) & (F.col("x.page.size") >= similarity * F.col("y.page.size")))
    pairs = pairs.select(F.col("x.page").alias("a"), F.col("y.page").alias("b")).distinct()
    looked_up = pairs.join(links.select("title", "linker"), F.col("a.title") == F.col("title")).drop("title")
    both = looked_up.join(links.select("title", F.col("linker").alias("other")), (F.col("b.title") == F.col("title")) & (F.col("linker") == F.col("other")))
    shared = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    return shared.where(_similarity("a.size", "b.size") >= similarity)


def one_edit_apart(names: DataFrame, others: DataFrame, name: str, other: str) -> DataFrame:
    """Rows of ``names`` with each value of ``others`` that one inserted,
    removed or replaced character or two swapped neighbours make of them.

    Such values are equal once at most one character is removed from each, so
    they are joined by the hashes of all texts that this gives, then compared.
    Those are many more than the values that they come from, so both sides are
    merged: no single process ever holds one whole.
    """

    def shortened(df: DataFrame, column: str) -> DataFrame:
        cut = f"transform(sequence(0, char_length({column})), i -> xxhash64(concat(substring({column}, 1, i), substring({column}, i + 2))))"
        return df.withColumn("_cut", F.explode(F.array_distinct(F.expr(cut))))

    longest = others.agg(F.max(F.char_length(other))).first()[0] or 0
    near = shortened(names.where(F.char_length(name) <= longest + 1), name)
    pairs = near.join(shortened(others.select(other), other).hint("merge"), "_cut").drop("_cut").distinct()
    slips = F.levenshtein(name, other)
    swap = f"concat(substring({name}, 1, i - 1), substring({name}, i + 1, 1), substring({name}, i, 1), substring({name}, i + 2)) = {other}"
    swapped = F.expr(f"char_length({name}) > 1 AND exists(sequence(1, greatest(char_length({name}) - 1, 1)), i -> {swap})")
    return pairs.where((slips == 1) | ((slips == 2) & swapped))
