"""Parquet tables of the link graph, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import spread

# Declared schemas: tables are never read with inference.
SCHEMAS = {
    "dump_records": "record_id BIGINT, dump_file STRING, byte_offset BIGINT, xml STRING",
    "wiki_pages": (
        "page_id BIGINT, ns INT, title STRING, redirect_title STRING, rev_id BIGINT, "
        "rev_ts TIMESTAMP, exported_at TIMESTAMP, text STRING"
    ),
    "link_lines": "shard STRING, line STRING",
    "adjacency_lines": "shard STRING, line STRING",
    "rank_runs": "run STRING, num_nodes BIGINT, iteration INT, saved_at TIMESTAMP",
    "rank_states": "run STRING, line STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema.

    Page texts are costly to parse, so tables of them that scan as fewer splits
    than there are cores are spread (see :func:`linkrank.session.spread`).
    """
    table = spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(table) if name in ("dump_records", "wiki_pages") else table
