"""Sources and sinks: parquet tables, text lines and XML page records."""

from linkrank.sources.sinks import (
    adjacency_lines,
    link_record_lines,
    rank_state_lines,
    write_adjacency,
    write_link_records,
    write_node_count,
    write_rank_state,
    write_ranking,
    write_rankings_per_run,
)
from linkrank.sources.tables import SCHEMAS, read_table
from linkrank.sources.text import (
    parse_adjacency,
    parse_link_records,
    parse_rank_state,
    read_adjacency,
    read_link_records,
    read_rank_state,
    union_shards,
)

__all__ = [
    "SCHEMAS",
    "adjacency_lines",
    "link_record_lines",
    "parse_adjacency",
    "parse_link_records",
    "parse_rank_state",
    "rank_state_lines",
    "read_adjacency",
    "read_link_records",
    "read_rank_state",
    "read_table",
    "union_shards",
    "write_adjacency",
    "write_link_records",
    "write_node_count",
    "write_rank_state",
    "write_ranking",
    "write_rankings_per_run",
]
