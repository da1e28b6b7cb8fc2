"""Repeated lines against a plain count of all lines."""

import random
from collections import defaultdict

import numpy as np
import pytest

from linkrank.llm.line_dedup import drop_repeated_lines, repeated_filter, _unpacked, places

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def plain(rows, documents, letters, keep_first):
    """Left text, lines and dropped lines of each row."""
    where = defaultdict(set)
    for row in set(rows):
        for i, line in enumerate((row[1] or "").split("\n")):
            where[key(line)].add((row[0] is None, row[0] or 0, i if keep_first else 0, row))
    found = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        left = []
        for i, line in enumerate(lines):
            shared = where[key(line)]
            first = keep_first and min(shared, key=lambda r: r[:3])[2:] == (i, row)
            if len(key(line)) < letters or len({r[3] for r in shared}) < documents or first:
                left.append(line)
        found.append((row[0] or -1, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(found)


def test_filter_holds_every_repeated_hash_and_few_others(spark):
    bits, rng = 1 << 20, np.random.default_rng(2)
    hashes = rng.integers(-(2**63), 2**63 - 1, 40_000)
    rows = [(hashes[i : i + 500].tolist(),) for i in range(0, 40_000, 500)] + [(hashes[:300].tolist(),)]
    slices = repeated_filter(spark.createDataFrame(rows, "hashes ARRAY<BIGINT>").repartition(7), bits)
    marked = np.unpackbits(np.concatenate([_unpacked(slices[i]) for i in sorted(slices)]))
    found = np.logical_and.reduce([marked[p.astype(np.int64)] == 1 for p in places(hashes, bits)])
    assert found[:300].all() and found[300:].mean() < 0.02
