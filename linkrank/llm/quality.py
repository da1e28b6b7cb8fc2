"""Quality rules: plain text statistics and a likelihood-ratio test.

A document fails at once if it is too short or repeats itself too much. The
others are scored by how much likelier their letter sequences are in trusted
text than in the corpus as a whole: hashed byte n-grams are counted over both,
and the score is the mean log-likelihood ratio of the two multinomials over
all n-grams of the document. Every document meets the same fixed threshold;
nothing is drawn at random.

Counts of the raw corpus cover all documents; the trusted side is a bounded
sample of documents that labels call good (``trusted_limit``). Null texts have
no words and fail; repeated rows are scored each; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import labelled_ids

BUCKETS = 1 << 16
N = 3
MIN_WORDS = 50
MAX_REPEATED = 0.5
THRESHOLD = -0.75
SYMBOLS = "#*$%&|<>"
HAS_WORD = re.compile(r"[^\x20\x09-\x0D]")


def ngrams(text: str | None) -> np.ndarray:
    """Bucket of each byte n-gram of a text, in order."""
    raw = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    if len(raw) < N:
        return np.empty(0, np.uint32)
    code = np.zeros(len(raw) - N + 1, np.uint32)
    for i in range(N):
        code = code * np.uint32(0x01000193) + raw[i : len(raw) - N + 1 + i] + np.uint32(1)
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x2C1B3C6D)
    return code >> np.uint32(16)


def ngram_counts(docs: DataFrame, trusted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts of all documents and of the ``trusted`` ids (sorted).

    Each task adds up its own counts; what reaches the driver is one number
    per bucket and side, whatever the size of the corpus.
    """
    out = pa.schema([("bucket", pa.int32()), ("raw", pa.int64()), ("target", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            ids = np.array([i.as_py() if i.is_valid else -1 for i in batch.column(0)], np.int64)
            known = np.isin(ids, trusted) & batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            for good, text in zip(known.tolist(), batch.column(1)):
                found = np.bincount(ngrams(text.as_py()), minlength=BUCKETS)
                counts[0] += found
                if good:
                    counts[1] += found
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), pa.array(counts[0][seen]), pa.array(counts[1][seen])], schema=out
        )

    found = (
        docs.select("doc_id", "text")
        .mapInArrow(run, "bucket INT, raw BIGINT, target BIGINT")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[found["bucket"]], target[found["bucket"]] = found["raw"], found["target"]
    return raw, target


def log_ratios(raw: np.ndarray, target: np.ndarray, prior: float = 1000.0) -> np.ndarray:
    """Log-likelihood ratio of target to raw per bucket. The target is smoothed
    towards the raw corpus, so n-grams too rare to judge count as neutral."""
    p = (raw + 0.5) / (raw + 0.5).sum()
    return np.log((target + prior * p) / (target.sum() + prior) / p)


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space only
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if HAS_WORD.search(line)]
    repeated = 0
    if len(words) > 3:
        number = {w: i for i, w in enumerate(dict.fromkeys(words))}
        w = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        _, pair = np.unique(w[:-1] * len(number) + w[1:], return_inverse=True)
        _, window, times = np.unique(
            pair[:-1] * len(number) + w[2:], return_inverse=True, return_counts=True
        )
        again = np.flatnonzero(times[window] > 1)
        inside = np.zeros(len(words), bool)
        for i in range(3):
            inside[again + i] = True
        repeated = int(inside.sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def quality_rules(
    docs: DataFrame, labels: DataFrame, trusted_limit: int = 20_000, judged: DataFrame | None = None
) -> DataFrame:
    """Per document its statistics, ``base_failed``, the likelihood ``score``
    (null without n-grams) and ``kept``. Learns from ``docs`` and answers for
    ``judged``, if given, whose doc_id need not be that of the labels."""
    trusted, _ = labelled_ids(labels, "quality", trusted_limit, F.col("quality") == 1)
    raw, target = ngram_counts(docs, trusted)
    ratios = log_ratios(raw, target).astype(np.float32) if target.sum() else np.zeros(BUCKETS, np.float32)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    out = pa.schema(
        [("doc_id", pa.int64()), *((n, pa.int64()) for n in names)]
        + [("base_failed", pa.bool_()), ("score", pa.float64()), ("kept", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py()
                found = statistics(text)
                failed = found[0] < MIN_WORDS or found[4] > MAX_REPEATED * found[0]
                grams = ngrams(text)
                score = float(ratios[grams].mean()) if len(grams) else None
                rows.append((*found, failed, score, not failed and score >= THRESHOLD))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(out)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=out)

    ddl = ", ".join(["doc_id BIGINT", *(f"{n} BIGINT" for n in names), "base_failed BOOLEAN, score DOUBLE, kept BOOLEAN"])
    return (docs if judged is None else judged).select("doc_id", "text").mapInArrow(run, ddl)
