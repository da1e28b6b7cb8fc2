"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

TABLES = ("dump_records", "wiki_pages", "link_lines", "adjacency_lines", "rank_runs", "rank_states")


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _plain(v):
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _split(row):
    key, floats = [], []
    for v in row:
        if isinstance(v, float):
            key.append("<float>")
            floats.append(v)
        else:
            key.append(_plain(v))
    return tuple(key), floats


def same_rows(got, expected, rel=1e-9, abs_tol=1e-15) -> str | None:
    """``None`` when both multisets of rows agree (floats within tolerance),
    else a description of the first difference."""
    a, b = defaultdict(list), defaultdict(list)
    for r in got:
        k, f = _split(r)
        a[k].append(f)
    for r in expected:
        k, f = _split(r)
        b[k].append(f)
    if a.keys() != b.keys():
        only_a = list(set(a) - set(b))[:3]
        only_b = list(set(b) - set(a))[:3]
        return f"rows differ: only in result {only_a}, only in reference {only_b}"
    for k in a:
        fa, fb = sorted(a[k]), sorted(b[k])
        if len(fa) != len(fb):
            return f"{k}: {len(fa)} rows vs {len(fb)}"
        for x, y in zip(fa, fb):
            for p, q in zip(x, y):
                if p is None or q is None or math.isnan(p) or math.isnan(q):
                    if not (p is q or (p != p and q != q)):
                        return f"{k}: {x} vs {y}"
                elif not math.isclose(p, q, rel_tol=rel, abs_tol=abs_tol):
                    return f"{k}: {x} vs {y}"
    return None
