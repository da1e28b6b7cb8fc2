"""Connected components of a large graph, by repeated contraction.

In each round every node points to the smallest node next to it, chains of
pointers are shortened, and links are rewritten between the nodes pointed to.
At least half of the linked nodes vanish per round, so few rounds are needed.
Each round's pointers are written to the shared scratch folder and read back:
the plan stays short, and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder, well compressed, and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _follow(pointers: DataFrame, onward: DataFrame) -> DataFrame:
    """Replace each pointer's target by the target's own pointer, if any."""
    step = onward.select(F.col("node").alias("root"), F.col("root").alias("next"))
    return pointers.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (a BIGINT, b BIGINT):
    ``root`` is one node of its component, the same for all its nodes. Nodes
    linked only to themselves may be missing; links with a null are ignored."""
    rounds = []
    links = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        pointers = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        pointers = saved(pointers.select("node", F.least("node", "least").alias("root")), "pointers")
        pointers = saved(_follow(_follow(pointers, pointers), pointers), "pointers")
        rounds.append(pointers)
        to_a = pointers.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        to_b = pointers.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        moved = links.join(to_a, "a").join(to_b, "b").where("root_a <> root_b")
        links = saved(moved.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[0]
    for later in rounds[1:]:
        found = _follow(found, later)
    return saved(found, "components")
