"""Token ids of a corpus as a folder of wavelet-matrix shard files.

Documents are put in ascending order of id, tokenized, and cut into shards of
whole documents. Each shard is one compressed file (a one-row Parquet file, so
any store that Spark writes to will do) with its documents' ids and lengths
and the bit-planes of its tokens. The files alone answer which token stands
at a place, how often a token occurs, and where.

Null texts count as empty; a null document id sorts first; repeated rows are
kept; other columns are ignored. An empty table gives an empty index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tokens import tokenizer
from linkrank.llm.wavelet import Plane, WaveletMatrix

SHARD = (
    "slice INT, shard INT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, "
    "zeros ARRAY<BIGINT>, bits ARRAY<BINARY>, ones_before ARRAY<BINARY>"
)
SHARD_ARROW = pa.schema(
    [
        ("slice", pa.int32()),
        ("shard", pa.int32()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("zeros", pa.list_(pa.int64())),
        ("bits", pa.list_(pa.binary())),
        ("ones_before", pa.list_(pa.binary())),
    ]
)


def write_token_index(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, levels: int = 16, shard_tokens: int = 1_000_000
) -> None:
    """Tokenize ``docs`` (doc_id, text) and write their index to ``path``.

    ``end_id`` closes each document. ``levels`` is the number of bit-planes:
    ids must be below ``2 ** levels``. A shard is closed once it holds
    ``shard_tokens``; only a longer document makes a larger one.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer(tokenizer_file).encode, np.array([end_id], "<u4")
        part, shard, doc_ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            if int(ids.max()) >> levels:
                raise ValueError(f"token ids need more than {levels} bit-planes")
            planes = WaveletMatrix.of(ids, levels).planes
            row = {
                "slice": part,
                "shard": shard,
                "n_tokens": len(ids),
                "doc_ids": doc_ids,
                "lengths": [len(t) for t in texts],
                "zeros": [p.zeros for p in planes],
                "bits": [p.bits.tobytes() for p in planes],
                "ones_before": [p.ones_before.tobytes() for p in planes],
            }
            return pa.RecordBatch.from_pylist([row], schema=SHARD_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append(np.concatenate([encode(text.as_py()), end]))
                held += len(texts[-1])
                if held >= shard_tokens:
                    yield close()
                    shard, doc_ids, texts, held = shard + 1, [], [], 0
        if texts:
            yield close()

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(build, SHARD)
        .write.option("maxRecordsPerFile", 1)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """The shards of an index, one row per file."""
    return spark.read.schema(SHARD).parquet(path)


def matrix(zeros: list[int], bits: list[bytes], ones_before: list[bytes], size: int) -> WaveletMatrix:
    """The wavelet matrix held in one shard's columns."""
    planes = [
        Plane(np.frombuffer(b, np.uint8), np.frombuffer(o, np.uint32), z) for z, b, o in zip(zeros, bits, ones_before)
    ]
    return WaveletMatrix(size, planes)


def _per_shard(index: DataFrame, rows, out: pa.Schema, ddl: str) -> DataFrame:
    """``rows(shard, matrix)`` gives the output columns of one shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                s = batch.slice(i, 1).to_pylist()[0]
                found = rows(s, matrix(s["zeros"], s["bits"], s["ones_before"], s["n_tokens"]))
                yield pa.RecordBatch.from_pydict(found, schema=out)

    return index.select(*SHARD_ARROW.names).mapInArrow(run, ddl)


def _starts(index: DataFrame) -> DataFrame:
    """Tokens in all shards before each one: a sum over slices, of which there
    are as many as tasks wrote them, and one inside each slice."""
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("slice").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    slices = index.groupBy("slice").agg(F.sum("n_tokens").alias("n"))
    slices = slices.select("slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    shards = index.select("slice", "shard", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("inside"))
    return shards.join(slices, "slice").select("slice", "shard", (F.col("before") + F.col("inside")).alias("shard_start"))


def document_digests(index: DataFrame) -> DataFrame:
    """Decode every shard: per document its place in the whole token sequence
    (``start``, ``n_tokens``) and the CRC-32 of its ids as little-endian
    unsigned 32-bit integers."""

    def rows(s: dict, m: WaveletMatrix) -> dict:
        ids, ends = m.decode(), np.cumsum(s["lengths"])
        starts = ends - np.array(s["lengths"])
        n = len(starts)
        return {
            "doc_id": s["doc_ids"],
            "slice": [s["slice"]] * n,
            "shard": [s["shard"]] * n,
            "place": starts,
            "n_tokens": s["lengths"],
            "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)],
        }

    out = pa.schema(
        [("doc_id", pa.int64()), ("slice", pa.int32()), ("shard", pa.int32())]
        + [(c, pa.int64()) for c in ("place", "n_tokens", "ids_crc32")]
    )
    ddl = "doc_id BIGINT, slice INT, shard INT, place BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    return (
        _per_shard(index, rows, out, ddl)
        .join(_starts(index), ["slice", "shard"])
        .select("doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
    )


def token_counts(index: DataFrame, tokens: list[int]) -> DataFrame:
    """How often each of ``tokens`` occurs in the corpus (rank queries only)."""

    def rows(s: dict, m: WaveletMatrix) -> dict:
        return {"token": tokens, "n": [m.rank(t) for t in tokens]}

    out = pa.schema([("token", pa.int64()), ("n", pa.int64())])
    return _per_shard(index, rows, out, "token BIGINT, n BIGINT").groupBy("token").agg(F.sum("n").alias("n"))


def token_occurrences(index: DataFrame, token: int) -> DataFrame:
    """Each occurrence of ``token``: the document and its place there, from 0
    (select queries only)."""

    def rows(s: dict, m: WaveletMatrix) -> dict:
        at, ends = m.occurrences(token), np.cumsum(s["lengths"])
        doc = np.searchsorted(ends, at, side="right")
        return {"doc_id": [s["doc_ids"][d] for d in doc], "place": at - (ends - np.array(s["lengths"]))[doc]}

    out = pa.schema([("doc_id", pa.int64()), ("place", pa.int64())])
    return _per_shard(index, rows, out, "doc_id BIGINT, place BIGINT")
