"""Benchmark passages in a corpus, found by spaced seeds.

A spaced seed is the hash of a few words at fixed distances; the words between
them do not count, so a passage in which some words were replaced still shares
seeds with the original. Seeds of the test items and of the documents are
joined on their hashes, and around each hit the two texts are laid side by
side: a document is contaminated if ``window`` aligned words (a shorter item:
all its words) hold at least ``share`` equal ones.

Most documents share no seed with any test item. A bitmap of fixed size that
marks the seeds of all items tells this inside the task that reads a document,
so that only the surroundings of likely hits are shuffled. Marks can be shared
by chance; the join on full hashes and the comparison of words settle it.

Words are compared in lower case. In scripts that put no spaces between words
each letter counts as one, and a window holds twice as many. Null texts have no
words; documents and items with fewer words than the shortest seed cannot match.
Items with equal words count as one and go by their smallest item_id. Repeated
documents are found each; a document without an id is reported with a null id.
Without documents or without items nothing is found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import saved

# Places of the words that count, from the first one on. With a fifth of the
# words replaced, these four find nearly every passage of 14 words or more.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 7, 9), (0, 3, 4, 6, 7), (0, 2, 3, 7, 9))
# Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters.
UNSPACED = (
    r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff"
    r"\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
)
UNSPACED_LETTER = re.compile(rf"(?=\w)[{UNSPACED}]")
# \w is left with the letters that the first part does not take
WORD, ASCII_WORD = re.compile(rf"[^\W{UNSPACED}]+|\w"), re.compile(r"\w+")
# The bitmap has 2 ** 26 places (8 MB), cut into rows as Spark's functions do.
PLACES = 1 << 26
ROW = 32_768


class WordHashes(dict):
    """64-bit hash of each word, kept for the words already seen."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word.encode())
        return found

    def of(self, text: str | None) -> np.ndarray:
        text = (text or "").lower()
        words = (ASCII_WORD if text.isascii() else WORD).findall(text)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def seeds(words: np.ndarray, mask: int) -> np.ndarray:
    """Hash of the spaced seed that starts at each place (signed)."""
    places = MASKS[mask]
    n = max(0, len(words) - places[-1])
    found = np.full(n, mask + 1, np.uint64)
    for p in places:
        found = (found ^ words[p : p + n]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found.view(np.int64)


def _item_words(benchmark: DataFrame, window: int) -> DataFrame:
    """``(item, item_id, words, size)``: distinct word sequences of the items,
    and how many words a window on each holds."""
    out = pa.schema([("item_id", pa.int64()), ("words", pa.list_(pa.int64())), ("size", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            words, sizes = [], []
            for text in batch.column(1).to_pylist():
                found = hashes.of(text)
                unspaced = len(UNSPACED_LETTER.findall(text or ""))
                words.append(found.view(np.int64))
                sizes.append(min(len(found), 2 * window if 2 * unspaced > len(found) else window))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.list_(pa.int64())), pa.array(sizes, pa.int32())], schema=out
            )

    found = benchmark.select("item_id", "text").mapInArrow(run, "item_id BIGINT, words ARRAY<BIGINT>, size INT")
    found = found.groupBy("words").agg(F.min("item_id").alias("item_id"), F.min("size").alias("size"))
    return found.select(F.xxhash64("words").alias("item"), "item_id", "words", "size")


def _item_seeds(items: DataFrame) -> DataFrame:
    """``(hash, item, place)`` of every seed of every item."""
    out = pa.schema([("hash", pa.int64()), ("item", pa.int64()), ("place", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch.column(0), batch.column(1)):
                words = words.values.to_numpy().view(np.uint64)
                for mask in range(len(MASKS)):
                    found = seeds(words, mask)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(np.full(len(found), item.as_py())), pa.array(np.arange(len(found), dtype=np.int32))],
                        schema=out,
                    )

    return items.select("item", "words").mapInArrow(run, "hash BIGINT, item BIGINT, place INT")


def _bitmap(item_seeds: DataFrame) -> np.ndarray:
    """Marks two places for each seed; 8 MB at most reach the driver."""
    places = F.explode(F.array(F.col("hash").bitwiseAND(PLACES - 1), F.shiftrightunsigned("hash", 38)))
    rows = (
        item_seeds.select(places.alias("place"))
        .groupBy(F.floor(F.col("place") / ROW).cast("int").alias("row"))
        .agg(F.bitmap_construct_agg((F.col("place") % ROW).cast("bigint")).alias("bits"))
        .collect()
    )
    found = np.zeros((PLACES // ROW, ROW // 8), np.uint8)
    for r in rows:
        found[r["row"]] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return found.reshape(-1)


def _regions(docs: DataFrame, bitmap: np.ndarray, reach: int) -> DataFrame:
    """Stretches of documents around likely hits: ``reach`` words either way.

    ``region`` is the hash of the stretch's words, so that copies of a passage
    with the same surroundings are compared once.
    """
    spread = docs.sparkSession.sparkContext.broadcast(bitmap)
    hit = pa.struct([("hash", pa.int64()), ("at", pa.int32())])
    out = pa.schema([("doc_id", pa.int64()), ("region", pa.int64()), ("words", pa.list_(pa.int64())), ("hits", pa.list_(hit))])

    def stretches(words: np.ndarray, marks: np.ndarray) -> Iterator[tuple[np.ndarray, list]]:
        found = []
        for mask in range(len(MASKS)):
            h = seeds(words, mask)
            u = h.view(np.uint64)
            low, high = u & np.uint64(PLACES - 1), u >> np.uint64(38)
            likely = np.flatnonzero(marks[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1)
            high = high[likely]
            likely = likely[(marks[high >> np.uint64(3)] >> (high & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
            found += [(int(at), int(h[at])) for at in likely]
        found.sort()
        first = 0
        for i in range(1, len(found) + 1):
            if i == len(found) or found[i][0] - found[i - 1][0] > 2 * reach:
                start = max(0, found[first][0] - reach)
                stretch = words[start : found[i - 1][0] + reach]
                yield stretch, [{"hash": h, "at": at - start} for at, h in found[first:i]]
                first = i

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, hashes = spread.value, WordHashes()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = [
                    {"doc_id": doc_id, "region": xxhash.xxh64_intdigest(words.tobytes()) - (1 << 63), "words": words.view(np.int64), "hits": hits}
                    for words, hits in stretches(hashes.of(text.as_py()), marks)
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=out)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id BIGINT, region BIGINT, words ARRAY<BIGINT>, hits ARRAY<STRUCT<hash: BIGINT, at: INT>>"
    )


def _compare(pairs: DataFrame, share: float) -> DataFrame:
    """Lay item and stretch side by side at ``shift``; keep true overlaps."""
    out = pa.schema([("region", pa.int64()), ("item_id", pa.int64()), ("equal_words", pa.int64()), ("similarity", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for region, item_id, shift, size, text, item in zip(*batch.columns):
                shift, size, text, item = shift.as_py(), size.as_py(), text.values.to_numpy(), item.values.to_numpy()
                start, end = max(0, -shift), min(len(item), len(text) - shift)
                equal = np.cumsum(np.concatenate([[0], item[start:end] == text[start + shift : end + shift]]))
                if end - start >= size:
                    best = int((equal[size:] - equal[:-size]).max())
                    if best >= share * size:
                        rows.append((region.as_py(), item_id.as_py(), int(equal[-1]), best / size))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(out)], schema=out)

    return pairs.select("region", "item_id", "shift", "size", "words", "item_words").mapInArrow(
        run, "region BIGINT, item_id BIGINT, equal_words BIGINT, similarity DOUBLE"
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.8) -> DataFrame:
    """One row per document and test item found in it: how many aligned words
    are equal, and the largest share of equal words in a window."""
    items = saved(_item_words(benchmark, window), "benchmark-items")
    item_seeds = saved(_item_seeds(items), "benchmark-seeds")
    reach = int(items.agg(F.max(F.size("words"))).first()[0] or 0)
    regions = saved(_regions(docs, _bitmap(item_seeds), reach), "regions")
    hits = regions.select("region", F.inline("hits")).distinct()
    shifts = hits.join(item_seeds, "hash").select("region", "item", (F.col("at") - F.col("place")).alias("shift")).distinct()
    stretches = regions.select("region", "words").dropDuplicates(["region"])
    pairs = shifts.join(stretches, "region").join(items.withColumnRenamed("words", "item_words"), "item")
    found = saved(_compare(pairs, share), "overlaps")
    return (
        regions.select("doc_id", "region")
        .join(found, "region")
        .groupBy("doc_id", "item_id")
        .agg(F.max("equal_words").alias("equal_words"), F.max("similarity").alias("similarity"))
    )
