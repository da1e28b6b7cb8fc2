"""Plain-Python versions of the rules, used to check the Spark jobs."""

from __future__ import annotations

import re
from collections import defaultdict

LINK = re.compile(r"\[\[(.*?)(\||\]\])", re.S)


def parse_adjacency_line(line: str) -> tuple[str, tuple[str, ...]]:
    f = line.rstrip("\t").split("\t")
    return f[0], tuple(f[1:])


def clean(parsed):
    """Distinct rows; titles with more than one distinct row set aside."""
    by_title = defaultdict(set)
    for title, links in parsed:
        by_title[title].add(links)
    return {t: next(iter(v)) for t, v in by_title.items() if len(v) == 1}


def pagerank(rows: dict[str, tuple[str, ...]], iterations: int, damping: float = 0.85):
    """Ranks of every vertex after each iteration (index 0 = start)."""
    n = len(rows)
    vertices = set(rows) | {d for links in rows.values() for d in links}
    r = {v: (1.0 / n if v in rows else 0.0) for v in vertices}
    history = [dict(r)]
    for _ in range(iterations):
        inc = defaultdict(float)
        for u, links in rows.items():
            if links:
                share = r[u] / len(links)
                for v in links:
                    inc[v] += share
        r = {v: (1.0 - damping) / n + damping * inc.get(v, 0.0) for v in vertices}
        history.append(dict(r))
    return history


def link_targets(text: str) -> list[str]:
    return [m.group(1) for m in LINK.finditer(text)]
