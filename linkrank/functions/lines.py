"""Tab-separated text line codecs.

Every text format of the graph is a line of tab-separated fields with no
header, quoting or escaping; ``"`` and ``&`` are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.functions.numbers import java_double

TAB = "\t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_tabs(line: Column | str) -> Column:
    """Remove every tab at the end of a line."""
    return F.regexp_replace(_col(line), r"\t+\z", "")


def split_fields(line: Column | str) -> Column:
    """Split on tabs keeping empty fields (``A\\t\\tB`` has three fields)."""
    return F.split(_col(line), TAB, -1)


def link_record_line(src: Column | str, dst: Column | str) -> Column:
    """``src`` for a page record, ``src<TAB>dst<TAB>`` for a link record."""
    s, d = _col(src), _col(dst)
    return F.when(d.isNull(), s).otherwise(F.concat(s, F.lit(TAB), d, F.lit(TAB)))


def adjacency_line(title: Column | str, links: Column | str) -> Column:
    """The title, then a tab before each link; a page without links is bare."""
    return F.concat_ws(TAB, _col(title), F.coalesce(_col(links), F.array().cast("array<string>")))


def rank_state_line(title: Column | str, rank: Column | str, links: Column | str) -> Column:
    """``title<TAB>rank`` then a tab before each link; no trailing tab."""
    return F.concat_ws(
        TAB,
        _col(title),
        F.coalesce(java_double(rank), F.lit("")),
        F.coalesce(_col(links), F.array().cast("array<string>")),
    )


def ranking_line(title: Column | str, rank: Column | str) -> Column:
    """``title<TAB>rank`` with the rank in Java double form."""
    return F.concat(_col(title), F.lit(TAB), java_double(rank))
