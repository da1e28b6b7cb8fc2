"""The ranking step as separate operators over a state table.

A state is ``(title, rank, links)``: one row per page with its current rank
and its out-links. One synchronous iteration is::

    rank_contributions -> sum_contributions -> attach_incoming -> apply_damping

These operators work on any state table (optionally keyed, for example by
run) and are what the saved-state jobs use; the iterative ranking over a
whole graph (``linkrank.operators.ranking``) uses the same rule on a layout
that is built once for many iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank import DAMPING, REPORT_FACTOR


def _no_links():
    return F.array().cast("array<string>")


def init_ranks(adjacency: DataFrame, n: int) -> DataFrame:
    """Iteration-0 state: every row at ``1/N``."""
    rank = F.lit(1.0) / F.lit(n) if n else F.lit(None).cast("double")
    return adjacency.withColumn("rank", rank)


def rank_contributions(state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Split each rank evenly over its out-links: one row per list entry
    (repeats and self-links each give a row); pages without links give none."""
    return state.where(F.size("links") > 0).select(
        *keys,
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        (F.col("rank") / F.size("links")).alias("contribution"),
    )


def sum_contributions(contributions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Total rank arriving at each target, combined map-side first."""
    return contributions.groupBy(*keys, F.col("dst").alias("title")).agg(F.sum("contribution").alias("incoming"))


def attach_incoming(state: DataFrame, incoming: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Full outer join: pages nobody links to keep ``incoming = 0``, and a
    target without a row of its own becomes a page without links."""
    joined = state.select(*keys, "title", "links").join(incoming, [*keys, "title"], "full")
    return joined.select(
        *keys,
        "title",
        F.coalesce("links", _no_links()).alias("links"),
        F.coalesce("incoming", F.lit(0.0)).alias("incoming"),
    )


def apply_damping(df: DataFrame, n, damping: float = DAMPING) -> DataFrame:
    """New rank ``(1 - d)/N + d * incoming``; ``n`` is a number or a column."""
    n_col = n if not isinstance(n, (int, float)) else F.lit(n)
    if isinstance(n, str):
        n_col = F.col(n)
    rank = F.lit(1.0 - damping) / n_col + F.lit(damping) * F.col("incoming")
    return df.withColumn("rank", rank).drop("incoming")


def pagerank_step(state: DataFrame, n, damping: float = DAMPING, keys: Sequence[str] = ()) -> DataFrame:
    """One synchronous iteration of a state table: ``(*keys, title, rank, links)``."""
    incoming = sum_contributions(rank_contributions(state, keys), keys)
    return apply_damping(attach_incoming(state, incoming, keys), n, damping).select(*keys, "title", "rank", "links")


def project_ranks(state: DataFrame) -> DataFrame:
    """Keep title and rank."""
    return state.select("title", "rank")


def filter_important(ranking: DataFrame, n, factor: float = REPORT_FACTOR) -> DataFrame:
    """Keep ranks at or above ``factor / N`` (bound included)."""
    n_col = F.col(n) if isinstance(n, str) else F.lit(n)
    return ranking.where(F.col("rank") >= F.lit(factor) / n_col)


def order_by_rank(ranking: DataFrame) -> DataFrame:
    """Total order: rank descending, then title ascending by code point."""
    return ranking.orderBy(F.desc("rank"), F.asc("title"))
