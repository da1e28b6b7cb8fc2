"""Words that repeat periodically ("a b c a b c a b c ..."), found and cut.

A run is a stretch of words with a smallest period q (words q apart are
identical) that no neighbouring word extends. Runs are found in an enhanced
suffix array, without a suffix tree:

* Suffixes are sorted by prefix doubling, which also numbers all substrings of
  1, 2, 4, ... words; equal numbers mean equal substrings.
* In every interval of suffixes that share exactly d words, each suffix i of
  the smaller child is looked up with the suffixes i + d and i - d. If that one
  is in the other child, a square of period d starts there (d words, twice)
  which cannot be rotated to the right.
* Each square is rotated to the left as far as the words allow. That gives
  whole runs; a run found with several periods keeps the smallest.

Texts are handled in blocks of half a million words, a longer text alone.
Texts without a long enough repeat hold no wanted run and skip the search.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUND = "doc_id BIGINT, n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, text STRING"
RUN_ARROW = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

# Words searched together, and suffixes looked up together: they bound memory.
WORDS_PER_BLOCK = 500_000
LOOKUPS = 500_000


def substring_numbers(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """``numbers[k][i]``: the rank of the 2**k words from i on, cut at the end
    of their text, among all such; up to the k where all differ. Each array
    has one more entry, -1."""
    n, at = len(words), np.arange(len(words))
    numbers = [np.unique(words, return_inverse=True)[1]]
    while numbers[-1].max() < n - 1:
        last, after = numbers[-1], at + (1 << len(numbers) - 1)
        more = np.where(after < ends, last[np.minimum(after, n - 1)] + 1, 0)
        numbers.append(np.unique(last * (n + 1) + more, return_inverse=True)[1])
    return [np.append(x, -1).astype(np.int32) for x in numbers]


def shared_words(numbers: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes ``a`` and ``b`` have in common."""
    shared = np.zeros(len(a), dtype=np.int64)
    for k in range(len(numbers) - 1, -1, -1):
        shared += (numbers[k][a + shared] == numbers[k][b + shared]).astype(np.int64) << k
    return shared


def intervals(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the nearest one before it that is not deeper, and the
    nearest one after it that is less deep. The two ends must be least deep."""
    values = depth.tolist()
    first, last = [0] * len(values), [len(values) - 1] * len(values)
    open_ = [0]
    for place, value in enumerate(values[1:], 1):
        while values[open_[-1]] > value:
            last[open_.pop()] = place
        first[place] = open_[-1]
        open_.append(place)
    return np.array(first), np.array(last)


def branching_squares(numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares that cannot be rotated to the right."""
    place = numbers[-1]  # of each suffix in sorted order
    n = len(place) - 1
    order = np.empty(n, dtype=np.int64)
    order[place[:n]] = np.arange(n)
    depth = np.full(n + 1, -1, dtype=np.int64)
    depth[1:n] = shared_words(numbers, order[:-1], order[1:])
    # the suffixes first..k-1 and k..last-1 are two children that part at k
    first, last = intervals(depth)
    split = np.flatnonzero(depth > 0)
    first, last, depth = first[split], last[split], depth[split]
    left = split - first <= last - split
    low, size = np.where(left, first, split), np.where(left, split - first, last - split)
    other = np.where(left, split, first), np.where(left, last, split)
    starts, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    total = np.cumsum(size)
    at = 0
    while at < len(split):
        upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + LOOKUPS)))
        part = np.repeat(np.arange(at, upto), size[at:upto])
        inner = np.arange(len(part)) - np.repeat(np.cumsum(size[at:upto]) - size[at:upto], size[at:upto])
        suffix, d = order[low[part] + inner], depth[part]
        for start, partner in ((suffix, suffix + d), (suffix - d, suffix - d)):
            there = place[np.maximum(partner, -1)]
            hit = (there >= other[0][part]) & (there < other[1][part])
            starts.append(start[hit])
            periods.append(d[hit])
        at = upto
    return np.concatenate(starts), np.concatenate(periods)


def runs_of(words: np.ndarray, ends: np.ndarray, shortest: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of the runs, in order, that have at least
    ``shortest`` words and ``times`` periods.

    ``words`` are numbers that differ between texts; ``ends`` holds for each
    word the place after the last one of its text.
    """
    if not len(words):
        return (np.empty(0, np.int64),) * 3
    numbers = substring_numbers(words, ends)
    start, period = branching_squares(numbers)
    end = start + 2 * period
    for k in range(len(numbers) - 1, -1, -1):
        before = np.maximum(start - (1 << k), 0)
        same = (start >= 1 << k) & (numbers[k][before] == numbers[k][before + period])
        start = np.where(same, before, start)
    length = end - start
    wanted = (length >= shortest) & (length >= times * period)
    start, length, period = start[wanted], length[wanted], period[wanted]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def repeated_texts(words: np.ndarray, sizes: np.ndarray, shortest: int, times: int) -> np.ndarray:
    """Which texts may hold a wanted run: those that repeat a stretch of words.

    A run of period q repeats all but q of its words q places on, so at least
    the smallest number that ``shortest`` and ``times`` leave over all q.
    """
    repeat = min(max(shortest - q, (times - 1) * q) for q in range(1, shortest + 1))
    text = np.repeat(np.arange(len(sizes)), sizes)
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    width = 1
    while 2 * width <= repeat and len(mixed) > width:
        mixed = mixed[:-width] * np.uint64(0xBF58476D1CE4E5B9) + mixed[width:]
        mixed ^= mixed >> np.uint64(31)
        width *= 2
    inside = text[: len(mixed)] == text[len(text) - len(mixed) :]
    mixed, text = mixed[inside], text[: len(inside)][inside]
    order = np.argsort(mixed)
    again = order[1:][mixed[order[1:]] == mixed[order[:-1]]]
    found = np.zeros(len(sizes), dtype=bool)
    found[text[again]] = True
    return found


def _search(texts: list[list[bytes]], shortest: int, times: int) -> Iterator[tuple[list[dict], bytes]]:
    """For each text its runs and the words left once repeats are cut."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    parts = []
    for i, text in enumerate(texts):
        parts.append(np.fromiter(map(number.__getitem__, text), np.int64, len(text)) + (i << 32))
    words = np.concatenate(parts)
    searched = repeated_texts(words, sizes, shortest, times)
    words = words[np.repeat(searched, sizes)]
    bounds = np.concatenate([[0], np.cumsum(np.where(searched, sizes, 0))])
    starts, lengths, periods = runs_of(words, np.repeat(bounds[1:], np.diff(bounds)), shortest, times)
    cuts = np.searchsorted(starts, bounds)
    for i, text in enumerate(texts):
        s, l, p = (x[cuts[i] : cuts[i + 1]] for x in (starts - bounds[i], lengths, periods))
        if len(s):
            covered = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(covered, s + p, 1)
            np.add.at(covered, s + l, -1)
            text = [text[w] for w in np.flatnonzero(np.cumsum(covered)[:-1] == 0).tolist()]
        runs = [dict(zip(("start", "length", "period"), r)) for r in zip(s.tolist(), l.tolist(), p.tolist())]
        yield runs, b" ".join(text)


def collapse_runs(docs: DataFrame, shortest: int = 24, times: int = 3) -> DataFrame:
    """Find and cut the periodic runs of each text of ``docs`` (doc_id, text).

    A run counts from ``shortest`` words and ``times`` periods on. Words are
    what ASCII white space separates. Returns one row per document: ``doc_id``,
    ``n_words``, ``runs`` (start, length and period in words, by start and
    period) and ``text``, the words joined by single spaces without those that
    a run repeats after its first period.

    A null text counts as empty: no words, no runs, an empty text. Repeated
    rows give a row each, a null ``doc_id`` stays null, other columns are
    ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            runs, left = zip(*_search(texts, shortest, times))
            columns = [
                pa.array(ids, pa.int64()),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array(runs, pa.list_(RUN_ARROW)),
                pa.array(left, pa.binary()).cast(pa.string()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "text"])

        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                if ids and held + len(words) > WORDS_PER_BLOCK:
                    yield found(ids, texts)
                    ids, texts, held = [], [], 0
                ids.append(doc_id)
                texts.append(words)
                held += len(words)
            if ids:
                yield found(ids, texts)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, FOUND)
