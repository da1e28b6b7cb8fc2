"""Streaming page-record jobs: validation with quarantine, and link records.

Both jobs parse each arriving XML record once. Good records and quarantined
ones land in the same exactly-once sink, in separate partition folders
(``kind=...``), so a record is either passed on or quarantined, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.links import link_targets, normalize_title
from linkrank.operators import extraction as ex
from linkrank.sources.xml import check_pages
from linkrank.streaming.files import SinkSpec, append_to_files

GOOD, QUARANTINED, VERTEX, LINK = "page", "quarantined", "vertex", "link"


def validated_pages(records: DataFrame) -> DataFrame:
    """Checked records: ``kind`` is ``page`` (with title and text) or
    ``quarantined`` (with the reason and the original xml)."""
    checked = check_pages(records)
    bad = F.col("reason").isNotNull()
    return checked.select(
        "record_id",
        "dump_file",
        F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(GOOD)).alias("kind"),
        "reason",
        "title",
        "text",
        F.when(bad, F.col("xml")).alias("xml"),
    )


def start_page_validation(records: DataFrame, spec: SinkSpec, **trigger) -> StreamingQuery:
    """Validate arriving page records; sink partitioned by ``kind``."""
    spec = SinkSpec(spec.path, spec.checkpoint, ("kind",))
    return append_to_files(validated_pages(records), spec, **trigger)


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Committed quarantine rows: ``record_id, dump_file, reason, xml``."""
    return spark.read.parquet(path).where(F.col("kind") == QUARANTINED).select("record_id", "dump_file", "reason", "xml")


def passed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Committed good pages: ``record_id, dump_file, title, text``."""
    return spark.read.parquet(path).where(F.col("kind") == GOOD).select("record_id", "dump_file", "title", "text")


def link_record_rows(records: DataFrame) -> DataFrame:
    """Per arriving record: a vertex row for a titled page, one row per
    link occurrence that is not a self-link, or a quarantine row.

    Each record is parsed once and gives an array of rows, which is exploded."""
    src = normalize_title("title")

    def row(kind: str, src: Column, dst: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), src.alias("src"), dst.alias("dst"))

    none = F.lit(None).cast("string")
    targets = F.transform(F.coalesce(link_targets("text"), F.array().cast("array<string>")), normalize_title)
    links = F.transform(F.filter(targets, lambda dst: dst != src), lambda dst: row(LINK, src, dst))
    rows = F.when(F.col("kind") == QUARANTINED, F.array(row(QUARANTINED, none, none))).when(
        F.col("title") != "", F.concat(F.array(row(VERTEX, src, none)), links)
    )
    return (
        validated_pages(records)
        .select("record_id", "dump_file", "reason", "xml", F.explode(rows).alias("row"))
        .select("record_id", "dump_file", "row.kind", "row.src", "row.dst", "reason", "xml")
    )


def start_link_records(records: DataFrame, spec: SinkSpec, **trigger) -> StreamingQuery:
    """Extract vertex and link rows from arriving page records."""
    spec = SinkSpec(spec.path, spec.checkpoint, ("kind",))
    return append_to_files(link_record_rows(records), spec, **trigger)


def current_link_records(spark: SparkSession, path: str) -> DataFrame:
    """Link records of everything committed so far: one row per vertex
    (``dst`` null) and one per distinct link whose target page has arrived."""
    rows = spark.read.parquet(path)
    titles = rows.where(F.col("kind") == VERTEX).select(F.col("src").alias("title"))
    links = rows.where(F.col("kind") == LINK).select("src", "dst")
    return ex.link_records(titles.distinct(), ex.clean_links_of(links, titles))
