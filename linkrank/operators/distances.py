"""Distances in clicks from one page to all others.

The search goes outwards one click at a time. Pages found at each distance are
written to the shared scratch folder and read back, so the plan stays short
however long the paths are, and a lost executor costs one step.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import scratch_path

_SCHEMA = "title STRING, clicks INT"


def click_distances(rows: DataFrame, start: DataFrame) -> DataFrame:
    """``(title, clicks)`` of every page that links lead to from ``start`` (one
    row ``title``), following the link lists of ``rows`` (titles unique).

    Each step joins the newest pages with their lists; the targets are made
    distinct before they are shuffled, so a hub is reached once per task.
    """
    spark = rows.sparkSession
    lists = rows.where(F.size("links") > 0).select("title", "links").persist(StorageLevel.MEMORY_AND_DISK)
    base = scratch_path(spark, "clicks")
    found: list[str] = []
    newest = start.select("title", F.lit(0).alias("clicks"))
    try:
        while True:
            path = f"{base}/clicks={len(found)}"
            newest.write.parquet(path)
            found.append(path)
            newest = spark.read.schema(_SCHEMA).parquet(path)
            known = spark.read.schema(_SCHEMA).parquet(*found)
            if newest.isEmpty():
                return known
            newest = (
                lists.join(newest.select("title"), "title")
                .select(F.explode("links").alias("title"))
                .distinct()
                .join(known.select("title"), "title", "left_anti")
                .select("title", F.lit(len(found)).alias("clicks"))
            )
    finally:
        lists.unpersist()
