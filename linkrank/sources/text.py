"""Text-line sources: link records, adjacency lists and saved rank states.

Each reader exists twice: ``parse_*`` works on a DataFrame that already holds
one text line per row (for example a staged table of lines), ``read_*``
scans text files or folders with Spark's text source, whose schema is fixed,
so nothing is inferred. Other columns of a parsed frame (``shard``, ``run``)
are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.lines import split_fields, strip_trailing_tabs
from linkrank.functions.numbers import parse_decimal


def _text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).withColumnRenamed("value", "line")


def parse_link_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """``src`` = text before the first tab (or the whole line); ``dst`` = the
    second field, null when missing or empty. Further fields are ignored, so a
    blank line declares the page ``''``."""
    f = split_fields(line)
    keep = [c for c in lines.columns if c != line]
    return lines.select(
        *keep,
        f.getItem(0).alias("src"),
        F.nullif(F.get(f, 1), F.lit("")).alias("dst"),
    )


def parse_adjacency(lines: DataFrame, line: str = "line") -> DataFrame:
    """``title`` = first field, ``links`` = the remaining fields in order.

    Trailing tabs are stripped first, so ``A`` and ``A<TAB>`` both have no
    links, while an empty field in the middle is a link to ``''``. A blank line
    or a line of tabs only is the page ``''`` with no links.
    """
    f = split_fields(strip_trailing_tabs(line))
    keep = [c for c in lines.columns if c != line]
    return lines.select(
        *keep,
        f.getItem(0).alias("title"),
        F.slice(f, 2, F.size(f)).alias("links"),
    )


def parse_rank_state(lines: DataFrame, line: str = "line") -> DataFrame:
    """``title<TAB>rank[<TAB>link]*`` into title, rank (null if unreadable)
    and links; a trailing tab after the rank is allowed."""
    f = split_fields(strip_trailing_tabs(line))
    keep = [c for c in lines.columns if c != line]
    return lines.select(
        *keep,
        f.getItem(0).alias("title"),
        parse_decimal(F.get(f, 1)).alias("rank"),
        F.slice(f, 3, F.size(f)).alias("links"),
    )


def read_link_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan link-record text files into ``(src, dst)``."""
    return parse_link_records(_text(spark, path))


def read_adjacency(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan adjacency text files into ``(title, links)``.

    Given a folder, every part file is read, so a graph delivered as many
    shards is read as their union.
    """
    return parse_adjacency(_text(spark, path))


def read_rank_state(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan saved iteration-state text files into ``(title, rank, links)``."""
    return parse_rank_state(_text(spark, path))


def union_shards(*frames: DataFrame) -> DataFrame:
    """UNION ALL of the parts of one graph, matched by column name."""
    if not frames:
        raise ValueError("union_shards needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
