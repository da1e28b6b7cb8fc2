"""Approximate answers for inputs too large to count exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct(occurrences: DataFrame, column: str = "dst", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values (relative standard error
    ``rsd``) and the exact number of rows, in one pass."""
    return occurrences.agg(
        F.approx_count_distinct(column, rsd).alias("targets"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def approx_quantiles(values: DataFrame, column: str, qs: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile summaries (rank error ``1/accuracy``), merged
    across partitions: one row per ``q``."""
    est = values.agg(F.percentile_approx(column, list(qs), accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "_value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("_value").cast("bigint").alias(column),
    )


def heavy_hitters(records: DataFrame, column: str = "dst", support: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Values named by at least ``support`` of the non-null rows, with
    approximate counts.

    Spark's frequent-items sketch follows ``tracked`` values per task and its
    counts are off by at most ``3.5 / tracked`` of the rows. Values from three
    quarters of ``support`` on are reported, so none at ``support`` is missed.
    """
    top = F.expr(f"approx_top_k(`{column}`, {int(2 / support)}, {tracked})")
    found = records.where(F.col(column).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("rows"))
    return (
        found.select("rows", F.inline("top").alias(column, "lines"))
        .where(F.col("lines") >= F.lit(0.75 * support) * F.col("rows"))
        .select(column, "lines")
    )
