"""Column expressions shared by the operators."""

from linkrank.functions.lines import (
    TAB,
    adjacency_line,
    link_record_line,
    rank_state_line,
    ranking_line,
    split_fields,
    strip_trailing_tabs,
)
from linkrank.functions.links import LINK_PATTERN, link_targets, normalize_title
from linkrank.functions.numbers import java_double, parse_decimal

__all__ = [
    "LINK_PATTERN",
    "TAB",
    "adjacency_line",
    "java_double",
    "link_record_line",
    "link_targets",
    "normalize_title",
    "parse_decimal",
    "rank_state_line",
    "ranking_line",
    "split_fields",
    "strip_trailing_tabs",
]
