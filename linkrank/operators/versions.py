"""Current page versions from repeated exports (an upsert by page id).

A page exported again may carry a newer or an older revision. The current row
of a page is the one with the greatest revision time, ties going to the
greater revision id and then to the later export. Taking a maximum is
associative and commutative, so merging exports one at a time, in any order,
gives the same table as merging them all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_COLUMNS = ("page_id", "ns", "title", "redirect_title", "rev_id", "rev_ts", "exported_at", "text")


def latest_page_versions(pages: DataFrame) -> DataFrame:
    """One row per ``page_id``: the chosen row's own values, nulls included.

    ``max_by`` is combined map-side, so a page exported a huge number of times
    is reduced before the shuffle.
    """
    order = F.struct("rev_ts", "rev_id", "exported_at")
    row = F.struct(*[c for c in PAGE_COLUMNS if c != "page_id"])
    return (
        pages.groupBy("page_id")
        .agg(F.max_by(row, order).alias("_row"))
        .select("page_id", *[F.col("_row")[c].alias(c) for c in PAGE_COLUMNS if c != "page_id"])
    )


def merge_export(current: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert one export into the current table.

    ``replaced`` counts, per page, the merges that put another row in place of
    one the page already had; a table without such counts starts at 0.
    """
    order = F.struct("rev_ts", "rev_id", "exported_at")
    row = F.struct(*[c for c in PAGE_COLUMNS if c != "page_id"])
    both = current.select(*PAGE_COLUMNS, F.coalesce("replaced", F.lit(0)).cast("bigint").alias("replaced")).unionByName(
        export.select(*PAGE_COLUMNS, F.lit(None).cast("bigint").alias("replaced"))
    )
    merged = both.groupBy("page_id").agg(
        F.max_by(row, order).alias("_row"),
        F.max(order).alias("_new"),
        F.max(F.when(F.col("replaced").isNotNull(), order)).alias("_old"),
        F.max("replaced").alias("_replaced"),
    )
    another = F.coalesce(F.col("_new") > F.col("_old"), F.lit(False)).cast("bigint")
    return merged.select(
        "page_id",
        *[F.col("_row")[c].alias(c) for c in PAGE_COLUMNS if c != "page_id"],
        (F.coalesce("_replaced", F.lit(0)) + another).alias("replaced"),
    )
