"""Upsert page exports into a current-pages table, one export at a time, and
follow what each export changes in the link graph and its ranks."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.extraction import build_link_graph, clean_links
from linkrank.operators.versions import merge_export
from linkrank.plans.ranking import GRAPH_SCHEMA, settled_ranks

_SCHEMA = (
    "page_id BIGINT, ns INT, title STRING, redirect_title STRING, rev_id BIGINT, "
    "rev_ts TIMESTAMP, exported_at TIMESTAMP, text STRING, replaced BIGINT"
)
_LINK_SCHEMA = "src STRING, dst STRING"
_CHANGE_SCHEMA = "exported_at TIMESTAMP, src STRING, dst STRING, change STRING"
_RANK_SCHEMA = "exported_at TIMESTAMP, title STRING, rank DOUBLE"
_LOG_SCHEMA = "version INT, exported_at TIMESTAMP, path STRING, written_at TIMESTAMP"


def _log(spark: SparkSession, table_dir: str) -> list:
    """Merges recorded so far, oldest first (one small row per export)."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{table_dir}/log").orderBy("version").collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _news(current: DataFrame, pages: DataFrame) -> bool:
    """Whether any of ``pages`` is new or wins over its current version."""
    order = F.struct("rev_ts", "rev_id", "exported_at")
    known = current.select("page_id", order.alias("known"))
    return not (
        pages.groupBy("page_id").agg(F.max(order).alias("newest"))
        .join(known, "page_id", "left")
        .where(F.col("known").isNull() | (F.col("newest") > F.col("known")))
        .isEmpty()
    )


def upsert_exports(spark: SparkSession, pages: DataFrame, table_dir: str) -> DataFrame:
    """Merge the exports of ``pages`` (one per ``exported_at``) in export
    order into ``table_dir`` and return the final current table: the columns
    of ``pages`` and ``replaced``, how many merges replaced the page's row.

    After every merge the current table is written to
    ``version=<i>/attempt=<id>/`` and then a log record naming it to
    ``log/record=<id>/``. Run again after a stop, the job continues from the
    last logged version; a half-written version is simply never named. Rows
    of exports merged before are merged once more, all together, if some came
    late and win over the current ones: merging takes a maximum, so known rows
    change nothing.
    Only the list of export times and the log reach the driver; every merge
    is one distributed aggregation over the previous version and the export.
    """
    table_dir = table_dir.rstrip("/")
    log = _log(spark, table_dir)
    done = {r["exported_at"] for r in log}
    exports = [r[0] for r in pages.select("exported_at").distinct().orderBy("exported_at").collect()]
    if log:
        current = spark.read.schema(_SCHEMA).parquet(log[-1]["path"])
        version = log[-1]["version"] + 1
    else:
        current, version = spark.createDataFrame([], _SCHEMA), 0
    attempt = uuid.uuid4().hex
    again = [at for at in exports if at in done]
    if again and not _news(current, pages.where(F.col("exported_at").isin(again))):
        again = []
    for merge in [again] * bool(again) + [[at] for at in exports if at not in done]:
        at = merge[-1]
        merged = merge_export(current, pages.where(F.col("exported_at").isin(merge)))
        path = f"{table_dir}/version={version}/attempt={attempt}"
        merged.write.mode("errorifexists").parquet(path)
        spark.createDataFrame(
            [(version, at, path, _dt.datetime.now(_dt.timezone.utc))], _LOG_SCHEMA
        ).coalesce(1).write.mode("errorifexists").parquet(f"{table_dir}/log/record={uuid.uuid4().hex}")
        current = spark.read.schema(_SCHEMA).parquet(path)
        version += 1
    return current


def link_graph_changes(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """The links that each export of ``pages`` adds to the current link graph
    and removes from it: ``(exported_at, src, dst, change)``.

    The exports are merged in order into ``pages/`` under the new folder
    ``out_dir``. The clean links of each version of that table are written to
    ``links/version=<i>/`` and compared with those of the version before, link
    by link; what differs goes to ``changes/version=<i>/``.
    """
    out = out_dir.rstrip("/")
    upsert_exports(spark, pages, f"{out}/pages")
    before = spark.createDataFrame([], _LINK_SCHEMA)
    changes = []
    for merge in _log(spark, f"{out}/pages"):
        links = f"{out}/links/version={merge['version']}"
        clean_links(spark.read.schema(_SCHEMA).parquet(merge["path"])).write.mode("errorifexists").parquet(links)
        after = spark.read.schema(_LINK_SCHEMA).parquet(links)
        step = after.withColumn("step", F.lit(1)).unionByName(before.withColumn("step", F.lit(-1)))
        changes.append(f"{out}/changes/version={merge['version']}")
        (
            step.groupBy("src", "dst")
            .agg(F.sum("step").alias("step"))
            .where(F.col("step") != 0)
            .select(
                F.lit(merge["exported_at"]).alias("exported_at"),
                "src",
                "dst",
                F.when(F.col("step") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
            )
            .write.mode("errorifexists")
            .parquet(changes[-1])
        )
        before = after
    if not changes:
        return spark.createDataFrame([], _CHANGE_SCHEMA)
    return spark.read.schema(_CHANGE_SCHEMA).parquet(*changes)


def refresh_ranks(spark: SparkSession, pages: DataFrame, out_dir: str, tolerance: float = 1e-3) -> DataFrame:
    """Page ranks after each export of ``pages``: ``(exported_at, title, rank)``,
    each within ``tolerance`` (relative) of the rank that endless iteration
    gives.

    The exports are merged in order into ``pages/`` under the new folder
    ``out_dir``. The link graph of each version goes to ``graph/version=<i>/``
    and its ranks to ``ranks/version=<i>/``; they start from those of the version
    before, so what an export leaves alone is nearly settled from the start.
    """
    out = out_dir.rstrip("/")
    upsert_exports(spark, pages, f"{out}/pages")
    ranks, before, found = None, 0, []
    for merge in _log(spark, f"{out}/pages"):
        graph = f"{out}/graph/version={merge['version']}"
        build_link_graph(spark.read.schema(_SCHEMA).parquet(merge["path"])).write.mode("errorifexists").parquet(graph)
        rows = spark.read.schema(GRAPH_SCHEMA).parquet(graph)
        pages_now = rows.count()
        if ranks is not None and pages_now:
            # the total of all ranks hardly changes with the number of pages
            ranks = ranks.withColumn("rank", F.col("rank") * F.lit(before / pages_now))
        settled = settled_ranks(rows, ranks, tolerance).select(F.lit(merge["exported_at"]).alias("exported_at"), "title", "rank")
        found.append(f"{out}/ranks/version={merge['version']}")
        settled.write.mode("errorifexists").parquet(found[-1])
        ranks, before = spark.read.schema(_RANK_SCHEMA).parquet(found[-1]).select("title", "rank"), pages_now
    if not found:
        return spark.createDataFrame([], _RANK_SCHEMA)
    return spark.read.schema(_RANK_SCHEMA).parquet(*found)
