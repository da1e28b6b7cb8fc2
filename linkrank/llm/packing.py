"""Packing documents into training sequences by the sum-of-squares rule.

Every document is tokenized and closed with an end id; only documents longer
than a sequence are cut. Pieces then go, one by one, to the place where the
squared numbers of open sequences per residual gap become smallest: this keeps
gaps of every size in stock, so that later pieces find one that they fill.

Pieces are dealt to tasks at random (by hash) and packed there, largest first;
a task keeps only its open sequences. Null texts count as empty, repeated rows
are packed each, other columns are ignored and an empty table packs to none.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.tokens import tokenizer

PIECE = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, ids BINARY"
PIECE_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32())]
    + [(c, pa.int64()) for c in ("start", "length", "ids_crc32")]
    + [("ids", pa.binary())]
)


# Text packed by one task (about 12 million tokens): enough that the few
# sequences which it leaves partly filled do not count.
LETTERS_PER_TASK = 32_000_000


class SumOfSquares:
    """Places lengths in sequences of ``capacity``; see the module's rule."""

    def __init__(self, capacity: int):
        self.capacity, self.made = capacity, 0
        # open[g]: the open sequences with g tokens left; count[g]: how many
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = np.zeros(capacity + 1, dtype=np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``length`` tokens."""
        c, n = self.capacity, self.count
        # change of the sum when a gap g becomes g - length; gap 0 is closed
        change = 2 * (n[: c + 1 - length] - n[length:]) + 2
        change[0] = 1 - 2 * n[length]
        change[n[length:] == 0] = np.iinfo(np.int64).max
        # a new sequence only adds one to the count of the gap that it gets
        change[c - length] = 2 * n[c - length] + 1 if length < c else 0
        gap = int(np.argmin(change)) + length
        if gap == c:
            sequence, self.made = self.made, self.made + 1
        else:
            sequence = self.open[gap].pop()
            n[gap] -= 1
        if gap > length:
            self.open[gap - length].append(sequence)
            n[gap - length] += 1
        return sequence, c - gap


def pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of every document, at most ``capacity`` long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer(tokenizer_file).encode, np.array([end_id], "<u4")
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, part = [], batch.slice(at, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = np.concatenate([encode(text.as_py()), end])
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        cut = ids[start : start + capacity].tobytes()
                        rows.append((doc_id, piece, start, len(cut) // 4, zlib.crc32(cut), cut))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE_ARROW)], schema=PIECE_ARROW
                )

    return docs.select("doc_id", "text").mapInArrow(run, PIECE)


def pack(found: DataFrame, capacity: int, tasks: int) -> DataFrame:
    """Give each row with a ``length`` a ``sequence_id`` and an ``offset``.

    ``tasks`` is the number of independent packings; each leaves a few
    sequences partly filled, so it should grow with the data, not with cores.
    """
    place = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    @F.arrow_udf(place)
    def placed(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first, packing = TaskContext.get().partitionId() << 40, SumOfSquares(capacity)
        for column in lengths:
            found = [packing.place(n) for n in column.to_pylist()]
            columns = [pa.array([first + s for s, _ in found], pa.int64()), pa.array([o for _, o in found], pa.int64())]
            yield pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    dealt = found.repartition(tasks, F.xxhash64("doc_id", "start", "ids_crc32"))
    ordered = dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
    # only the lengths go to Python, one after the other; ids stay where they are
    return ordered.withColumn("place", placed.asNondeterministic()("length")).select(*found.columns, "place.*")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, with_ids: bool = True
) -> DataFrame:
    """Tokenize and pack ``docs`` (doc_id, text).

    One row per piece: its document, number, start and length there, CRC-32
    and (``with_ids``) its ids as little-endian unsigned 32-bit integers,
    with the sequence it goes to and its offset in that sequence.
    """
    found = pieces(docs, tokenizer_file, end_id, capacity)
    letters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = 1 + letters // LETTERS_PER_TASK
    return pack(found if with_ids else found.drop("ids"), capacity, tasks)
