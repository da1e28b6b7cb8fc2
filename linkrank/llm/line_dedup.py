"""Lines that many documents share, dropped from all of them or all but one.

Most lines of a corpus occur once, and those never leave their task:

1. Each task marks its line hashes in a Bloom filter of hashes seen once and
   one of hashes seen twice. Merged over all tasks, a place marked in two "once"
   filters counts as marked twice, so every repeated line is in the "twice"
   filter, with few others.
2. Lines in the "twice" filter are suspected repeats. Only these are shuffled,
   by a SHA-256 digest, and counted exactly; there the first occurrence is
   chosen too.
3. The numbers of the lines to drop go back to their documents.

The filters take 16 bits per line of the corpus, up to ``MAX_BITS`` each, so
that every worker can hold one. A larger corpus marks them more densely: more
lines are then suspected and shuffled, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.components import saved

BITS_PER_LINE = 16
MIN_BITS, MAX_BITS = 1 << 20, 1 << 30
# The filters travel in slices; a task marks so many hashes before it sends them.
SLICE_BITS = 1 << 20
HASHES_HELD = 2_000_000

SLICE = pa.schema([("slice", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])

# A line's key: without white space around it, and in lower case.
LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
KEYS = f"transform(split({LOWER}, '\\n', -1), line -> trim(BOTH ' \t\n\v\f\r' FROM line))"


def places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each hash in a filter of ``bits`` bits (a power of 2)."""
    hashes, mask = hashes.astype(np.uint64), np.uint64(bits - 1)
    return hashes & mask, hashes >> np.uint64(32) & mask


def _packed(marked: np.ndarray) -> bytes:
    bits = np.zeros(SLICE_BITS, dtype=bool)
    bits[marked] = True
    return zstandard.compress(np.packbits(bits).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8)


def _slices(hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    """The marks of ``hashes``, slice by slice."""
    marks = np.sort(np.concatenate(places(hashes, bits)))
    again = np.unique(marks[1:][marks[1:] == marks[:-1]])
    rows = []
    for number in np.unique(marks // SLICE_BITS).tolist():
        first, last = number * SLICE_BITS, (number + 1) * SLICE_BITS
        parts = (x[slice(*np.searchsorted(x, [first, last]))] - first for x in (marks, again))
        rows.append((number, *map(_packed, parts)))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SLICE)], schema=SLICE)


def repeated_filter(hashes: DataFrame, bits: int) -> dict[int, bytes]:
    """The merged "twice" filter of ``hashes`` (one array per document, each
    hash once), as compressed slices."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).flatten().to_numpy())
            size += len(held[-1])
            if size > HASHES_HELD:
                yield _slices(np.concatenate(held), bits)
                held, size = [], 0
        if size:
            yield _slices(np.concatenate(held), bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            both = [zstandard.compress(x.tobytes(), 1) for x in (once, twice)]
            return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip((current, *both), SLICE)], schema=SLICE)

        current = None
        for batch in batches:
            for number, *marks in zip(*(c.to_pylist() for c in batch.columns)):
                if number != current:
                    if current is not None:
                        yield done()
                    current, once, twice = number, np.zeros(SLICE_BITS // 8, np.uint8), np.zeros(SLICE_BITS // 8, np.uint8)
                more, more_twice = map(_unpacked, marks)
                twice |= more_twice | once & more
                once |= more
        if current is not None:
            yield done()

    ddl = "slice INT, once BINARY, twice BINARY"
    marks = hashes.mapInArrow(mark, ddl).repartition(F.col("slice")).sortWithinPartitions("slice")
    return {r["slice"]: bytes(r["twice"]) for r in marks.mapInArrow(merge, ddl).select("slice", "twice").collect()}


def _suspects(slices: dict[int, bytes], bits: int):
    """A function of line hashes: the numbers of those lines in the filter."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def suspects(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        marked = np.zeros(bits // 8, np.uint8)
        for number, data in slices.items():
            marked[number * SLICE_BITS // 8 : (number + 1) * SLICE_BITS // 8] = _unpacked(data)
        for column in columns:
            hashes = column.flatten()
            found = hashes.is_valid().to_numpy(zero_copy_only=False)
            for place in places(hashes.fill_null(0).to_numpy(), bits):
                found &= (marked[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
            starts = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])
            at = np.flatnonzero(found)
            bounds = np.searchsorted(at, starts)
            inner = at - np.repeat(starts[:-1], np.diff(bounds))
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(inner, pa.int32()))

    return suspects


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without their lines of the given numbers."""
    left = []
    for text, numbers in zip(texts.to_pylist(), dropped.to_pylist()):
        if text is not None:
            numbers = set(numbers)
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in numbers)
        left.append(text)
    return pa.array(left, pa.string())


def drop_repeated_lines(
    docs: DataFrame, documents: int = 10, letters: int = 1, keep_first: bool = False
) -> DataFrame:
    """``docs`` (doc_id, text) without the lines found in at least ``documents``
    documents.

    Lines are compared without the ASCII white space around them and without
    regard to the case of A-Z; those of fewer than ``letters`` characters always
    stay. With ``keep_first`` the first occurrence of each repeated line stays
    too: the one in the smallest ``doc_id`` (null last), and there the first.

    Returns ``doc_id``, ``text`` (what is left, joined by line breaks),
    ``n_lines`` (before dropping) and ``n_dropped``. A null text counts as empty,
    which is one empty line. Rows equal in id and text count as one document and
    keep the same lines. Other columns are ignored, and an empty table gives no
    rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    row = [F.xxhash64(F.lit(seed), "doc_id", F.coalesce("text", F.lit(""))).alias(f"row_{seed}") for seed in (0, 1)]
    hashes = f"transform({KEYS}, k -> IF(char_length(k) >= {max(letters, 1)}, xxhash64(k), NULL))"
    lines = docs.agg(F.sum(F.length("text") - F.length(F.translate("text", "\n", "")) + 1)).first()[0] or 0
    bits = min(max(MIN_BITS, 1 << int(lines * BITS_PER_LINE).bit_length()), MAX_BITS)
    slices = repeated_filter(docs.select(F.array_compact(F.array_distinct(F.expr(hashes))).alias("hashes")), bits)

    keyed = docs.select("doc_id", *row, F.expr(KEYS).alias("keys"))
    keyed = keyed.withColumn("hashes", F.expr(hashes.replace(KEYS, "keys")))
    suspected = keyed.withColumn("lines", _suspects(slices, bits)("hashes")).where(F.size("lines") > 0)
    found = suspected.select(
        "doc_id", "row_0", "row_1", F.explode(F.expr("transform(lines, i -> struct(i AS line, unhex(sha2(keys[i], 256)) AS digest))")).alias("at")
    )
    found = saved(found.select("doc_id", "row_0", "row_1", "at.line", "at.digest"), "suspected-lines")

    # a line counts once per document, whatever its copies there
    firsts = found.groupBy("digest", "doc_id", "row_0", "row_1").agg(F.min("line").alias("line"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_0", "row_1", "line")
    repeated = firsts.groupBy("digest").agg(F.count(F.lit(1)).alias("documents"), F.min(place).alias("first"))
    repeated = saved(repeated.where(F.col("documents") >= documents).select("digest", "first"), "repeated-lines")
    dropped = found.join(repeated, "digest")
    if keep_first:
        dropped = dropped.where(place != F.col("first"))
    dropped = saved(dropped.groupBy("row_0", "row_1").agg(F.collect_set("line").alias("dropped")), "dropped-lines")

    text = F.coalesce("text", F.lit(""))
    left = docs.select("*", *row).join(dropped, ["row_0", "row_1"], "left")
    some = F.col("dropped").isNotNull()
    return left.select(
        "doc_id",
        F.coalesce(_without(F.when(some, text), "dropped"), text).alias("text"),
        (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("bigint").alias("n_lines"),
        F.when(some, F.size("dropped")).otherwise(0).cast("bigint").alias("n_dropped"),
    )
