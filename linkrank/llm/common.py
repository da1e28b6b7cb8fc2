"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTER = regex.compile(r"\p{L}")


def labelled_ids(labels: DataFrame, label: str, limit: int, where: Column | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A bounded sample of labelled rows: ids (sorted) and their 0/1 labels.

    The ``limit`` rows with the smallest hashed id are taken, so the sample
    is the same on every run. Rows with a null id or label are left out; an id
    labelled more than once counts with its largest label.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if where is not None:
        rows = rows.where(where)
    found = (
        rows.select("doc_id", F.col(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", F.desc("y"))
        .limit(limit)
        .collect()
    )
    best: dict[int, int] = {}
    for r in found:
        best[r["doc_id"]] = max(r["y"], best.get(r["doc_id"], 0))
    ids = np.array(sorted(best), dtype=np.int64)
    return ids, np.array([best[i] for i in ids.tolist()], dtype=np.int64)


def fold_of(doc_id: str = "doc_id") -> Column:
    """Fold 0 to 3 of a document: CRC-32 of its id as text, modulo 4."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4
