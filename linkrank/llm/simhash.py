"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A fingerprint has a bit set where over half of the document's word-shingle
hashes have it. Documents whose fingerprints differ in a few bits are linked,
and linked documents form groups.

Pairs are found without comparing everything with everything, and without
missing one:

* Equal fingerprints are merged first, so copies cost nothing.
* The 64 bits are cut into ``bits + 3`` blocks. Two fingerprints that differ
  in at most ``bits`` bits agree on at least three whole blocks, so it is
  enough to look inside buckets of fingerprints that share three blocks.
* In a bucket, the Hamming distance of each fingerprint to many reference
  fingerprints (pivots) is tabled. By the triangle inequality two linked
  fingerprints have rows that differ by at most ``bits`` in every coordinate;
  other pairs are discarded, and the survivors are verified bit by bit.
* A large bucket yields the links of a spanning forest, never all its pairs:
  a fingerprint that has been reached is not compared again.
* A bucket too large for one task is split by the same rule: the bits that its
  fingerprints may still differ in are cut into ``bits + 4`` finer blocks, and
  each four of them make a smaller bucket.

Null texts count as empty; documents without words have fingerprint zero and
are linked like any other. Repeated rows are kept; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import components, saved

# Reference fingerprints: any fixed random ones do.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)
# Buckets up to this size are compared pair by pair.
SMALL = 64
# Buckets beyond this size are split before they are compared.
LARGE = 1 << 15


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """SimHash of a text: ASCII letters in lower case, words parted by ASCII
    white space, shingles with repeats, hashed with XXH64."""
    # on bytes, lower() and split() know ASCII only
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, seed)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle].tolist()]
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())], "<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fp)`` of every document; ``fp`` is the signed 64-bit value."""
    out = pa.schema([("doc_id", pa.int64()), ("fp", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], schema=out)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id BIGINT, fp BIGINT")


def _close(fps: np.ndarray, table: np.ndarray, a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Which of the pairs ``(a, b)`` of indexes are at most ``bits`` apart:
    pivot by pivot the tabled distances discard pairs, then bits are compared."""
    left = np.arange(len(b))
    for pivot in table:
        left = left[np.abs(pivot[a[left]] - pivot[b[left]]) <= bits]
        if not len(left):
            return left
    return left[np.bitwise_count(fps[a[left]] ^ fps[b[left]]) <= bits]


def _forest(fps: np.ndarray, table: np.ndarray, members: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what the close pairs of ``members`` connect; each
    reached member is compared only with those not reached yet."""
    reached, rest = [members[:1]], members[1:]
    while len(rest):
        if not reached:
            reached, rest = [rest[:1]], rest[1:]
            continue
        front = reached.pop()
        at, front = front[0], front[1:]
        if len(front):
            reached.append(front)
        near = _close(fps, table, np.full(len(rest), at), rest, bits)
        if len(near):
            yield np.full(len(near), at), rest[near]
            reached.append(rest[near])
            rest = np.delete(rest, near)


def bucket_links(fps: np.ndarray, starts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside buckets that lie end to end in ``fps`` (unsigned, distinct
    in each bucket) and begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(fps)))
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    table = np.array([np.bitwise_count(fps ^ p) for p in PIVOTS], dtype=np.int8)
    found = []
    # pairs of small buckets are compared for all buckets at once
    small = np.flatnonzero((sizes[bucket] > 1) & (sizes[bucket] <= SMALL))
    for step in range(1, SMALL):
        first = np.flatnonzero(bucket[small[step:]] == bucket[small[:-step]])
        if not len(first):
            break
        a, b = small[first], small[first + step]
        near = _close(fps, table, a, b, bits)
        found.append((a[near], b[near]))
    for large in np.flatnonzero(sizes > SMALL):
        members = np.arange(starts[large], starts[large] + sizes[large])
        found += _forest(fps, table, members, bits)
    if not found:
        return fps[:0], fps[:0]
    return fps[np.concatenate([a for a, _ in found])], fps[np.concatenate([b for _, b in found])]


def block_masks(places: list[int], bits: int, agree: int) -> list[int]:
    """Cut the bit ``places`` into ``bits + agree`` blocks and mask every
    ``agree`` of them: two fingerprints that differ in at most ``bits`` of the
    places are equal under at least one mask."""
    blocks = [sum(1 << int(p) for p in block) for block in np.array_split(places, bits + agree)]
    return [sum(some) for some in combinations(blocks, agree)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _compared(keyed: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` inside each bucket ``(mask, key)`` of fingerprints."""
    out = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        a, b = bucket_links(rows[:, 0].copy().view(np.uint64), starts, bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows of the last bucket, which may go on in the next batch
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.column_stack([c.to_numpy() for c in batch.columns])
            before = held[-1][-1:] if held else rows[:1]
            keys = np.concatenate([before, rows])[:, 1:]
            starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
            if len(starts):
                whole = np.concatenate([*held, rows[: starts[-1]]])
                shift = len(whole) - starts[-1]
                yield links(whole, np.unique([0, *(starts[:-1] + shift)]))
                held, rows = [], rows[starts[-1] :]
            if len(rows):
                held.append(rows)
        if held:
            yield links(np.concatenate(held), np.zeros(1, dtype=np.int64))

    return keyed.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(run, "a BIGINT, b BIGINT")


def _split(keyed: DataFrame, masks: list[int], bits: int) -> DataFrame:
    """The same fingerprints in smaller buckets, of the same columns."""
    finer = [[m | f for f in block_masks([p for p in range(64) if not m >> p & 1], bits, 4)] for m in masks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps, mask = (batch.column(i).to_numpy() for i in range(2))
            for m in np.unique(mask).tolist():
                held = fps[mask == m]
                for i, f in enumerate(finer[m]):
                    place = np.full(len(held), m * len(finer[m]) + i)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (held, place, held & _signed(f))], names=["fp", "mask", "key"])

    return keyed.select("fp", "mask").mapInArrow(run, "fp BIGINT, mask BIGINT, key BIGINT")


def close_links(fps: DataFrame, bits: int, large: int = LARGE) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints ``fp`` that connect
    the same groups as all pairs at most ``bits`` apart. Buckets of more than
    ``large`` fingerprints are split."""
    masks = block_masks(list(range(64)), bits, 3)
    keys = F.array(
        *[
            F.struct(F.lit(i).cast("bigint").alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for i, m in enumerate(masks)
        ]
    )
    keyed = fps.select("fp", F.inline(keys))
    hot = saved(keyed.groupBy("mask", "key").count().where(F.col("count") > large).drop("count"), "large-buckets")
    if hot.isEmpty():
        return _compared(keyed, bits)
    rest = _compared(keyed.join(hot, ["mask", "key"], "left_anti").select("fp", "mask", "key"), bits)
    return rest.unionByName(_compared(_split(keyed.join(hot, ["mask", "key"], "left_semi"), masks, bits), bits))


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Per document its ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id that links lead to, its own included
    (null only if no document of the group has an id)."""
    fps = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(fps.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    linked = components(close_links(distinct, bits)).withColumnRenamed("node", "fp")
    first = distinct.join(linked, "fp").groupBy("root").agg(F.min("least").alias("first"))
    group = distinct.join(linked.join(first, "root"), "fp", "left")
    # written and read back, so that Spark can split a fingerprint that very
    # many documents share when it joins them
    group = saved(group.select("fp", F.coalesce("first", "least").alias("component_id")), "groups")
    return fps.join(group, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
