"""Extraction jobs: XML dump files to link records and adjacency lists.

Each job reads its input paths, parses every page record exactly once (the
checked records are staged as parquet under the output folder), writes the
malformed records with their reason and original XML to ``quarantine/``
apart from the good ones, and writes its result as text lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import extraction as ex
from linkrank.plans.ranking import GRAPH_SCHEMA, rank_graph_job
from linkrank.sources.sinks import write_adjacency, write_link_records
from linkrank.sources.text import read_link_records
from linkrank.sources.xml import check_pages, read_page_xml


def stage_pages(spark: SparkSession, dump_path: str | list[str], output_dir: str) -> DataFrame:
    """Scan and check every page record once; write ``pages/`` (good pages:
    title, text) and ``quarantine/`` (reason and xml); return the good pages."""
    out = output_dir.rstrip("/")
    checked = check_pages(read_page_xml(spark, dump_path).withColumn("record_id", F.monotonically_increasing_id()))
    staged = checked.withColumn("status", F.when(F.col("reason").isNull(), "page").otherwise("quarantined"))
    staged.select("record_id", "status", "reason", "title", "text", F.when(F.col("reason").isNotNull(), F.col("xml")).alias("xml")).write.mode(
        "errorifexists"
    ).partitionBy("status").parquet(f"{out}/staged")
    return spark.read.parquet(f"{out}/staged/status=page").select("record_id", "title", "text")


def quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Quarantined records of a staged dump: ``record_id, reason, xml``."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/staged/status=quarantined").select("record_id", "reason", "xml")


def extract_link_graph_job(spark: SparkSession, dump_path: str | list[str], output_dir: str) -> DataFrame:
    """Dump files to the clean adjacency list, written to ``graph/`` as
    ``title<TAB>link...`` lines (a page without links is its bare title), and
    to ``rows/`` as a table, which also keeps titles with tabs or line breaks
    apart. Returns that table."""
    out = output_dir.rstrip("/")
    ex.build_link_graph(stage_pages(spark, dump_path, out)).write.mode("errorifexists").parquet(f"{out}/rows")
    graph = spark.read.schema(GRAPH_SCHEMA).parquet(f"{out}/rows")
    write_adjacency(graph, f"{out}/graph")
    return graph


def extract_link_records_job(spark: SparkSession, dump_path: str | list[str], output_dir: str) -> DataFrame:
    """Dump files to page and clean link records, written to ``records/``."""
    out = output_dir.rstrip("/")
    pages = stage_pages(spark, dump_path, out)
    records = ex.link_records(ex.page_vertices(pages), ex.clean_links(pages))
    write_link_records(records, f"{out}/records")
    return records


def adjacency_from_records_job(spark: SparkSession, records_path: str | list[str], output_dir: str) -> DataFrame:
    """Link-record text files to one adjacency line per source, in ``graph/``."""
    adjacency = ex.build_adjacency(read_link_records(spark, records_path))
    write_adjacency(adjacency, f"{output_dir.rstrip('/')}/graph")
    return adjacency


def dump_rank_report_job(
    spark: SparkSession, dump_path: str | list[str], output_dir: str, at: Sequence[int] = (1, 8)
) -> DataFrame:
    """End to end: dump files to the graph (``extract/``) and its ranking
    (``rank/``: count, saved iterations, reports)."""
    out = output_dir.rstrip("/")
    return rank_graph_job(spark, extract_link_graph_job(spark, dump_path, f"{out}/extract"), f"{out}/rank", at)
