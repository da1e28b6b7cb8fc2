"""Text sinks: link records, adjacency lists, rank states, counts and reports.

Every sink writes UTF-8 text with Spark's text source: no header, quoting or
escaping, one line per row. Writers never overwrite: the target folder must
not exist yet, so a rerun cannot destroy earlier output.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.lines import adjacency_line, link_record_line, rank_state_line, ranking_line


def _write_lines(lines: DataFrame, path: str) -> None:
    lines.write.mode("errorifexists").text(path)


def link_record_lines(records: DataFrame) -> DataFrame:
    """``src`` for a page record, ``src<TAB>dst<TAB>`` for a link record."""
    return records.select(link_record_line("src", "dst").alias("line"))


def adjacency_lines(adjacency: DataFrame) -> DataFrame:
    """``title`` then a tab before each link; a page without links is bare."""
    return adjacency.select(adjacency_line("title", "links").alias("line"))


def rank_state_lines(state: DataFrame) -> DataFrame:
    """``title<TAB>rank`` then a tab before each link, no trailing tab."""
    return state.select(rank_state_line("title", "rank", "links").alias("line"))


def write_link_records(records: DataFrame, path: str) -> None:
    """Write ``(src, dst)`` records as link-record lines."""
    _write_lines(link_record_lines(records), path)


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """Write ``(title, links)`` rows as adjacency lines."""
    _write_lines(adjacency_lines(adjacency), path)


def write_rank_state(state: DataFrame, path: str) -> None:
    """Save an iteration state ``(title, rank, links)`` so a later run can
    resume from it; ranks read back bit for bit."""
    _write_lines(rank_state_lines(state), path)


def write_node_count(node_count: DataFrame, path: str) -> None:
    """Publish ``num_nodes`` as a file holding one integer line."""
    _write_lines(node_count.select(F.col("num_nodes").cast("string").alias("line")).coalesce(1), path)


def ordered_ranking(ranking: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Rows in report order: rank descending, then title ascending by code
    point (binary order of UTF-8 equals code point order)."""
    keys = list(partition_by or [])
    return ranking.orderBy(*keys, F.desc("rank"), F.asc("title"))


def write_ranking(ranking: DataFrame, path: str) -> None:
    """Publish ``(title, rank)`` as one ordered file of ``title<TAB>rank``.

    The published report is exactly one file, so one task sorts and writes
    it; an empty ranking gives an empty file.
    """
    ordered = ranking.repartition(1).sortWithinPartitions(F.desc("rank"), F.asc("title"))
    _write_lines(ordered.select(ranking_line("title", "rank").alias("line")), path)


def _folder_name(value: str) -> str:
    """A partition value as Spark spells it in a folder name."""
    return re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


def write_rankings_per_run(ranking: DataFrame, path: str, run: str = "run", names: DataFrame | None = None) -> None:
    """One ordered ``title<TAB>rank`` file per run, in folders ``run=<name>``.

    Each run's rows go to one task (a run's report is one file), sorted there
    by rank descending then title. Runs that only ``names`` knows get an empty
    file.
    """
    (
        ranking.repartition(run)
        .sortWithinPartitions(run, F.desc("rank"), F.asc("title"))
        .select(run, ranking_line("title", "rank").alias("line"))
        .write.mode("errorifexists")
        .partitionBy(run)
        .text(path)
    )
    if names is not None:
        # one name per run without an important page
        for (name,) in names.select(run).distinct().join(ranking.select(run), run, "left_anti").collect():
            write_ranking(ranking.where(F.lit(False)).select("title", "rank"), f"{path}/{run}={_folder_name(name)}")
