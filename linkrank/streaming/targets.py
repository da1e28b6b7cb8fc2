"""Running counts of link records per target while they arrive.

The counts are carried from batch to batch in the query's state store, which
its checkpoint saves: a stopped query goes on counting where it stopped. The
state holds every distinct link and one row per target; for more than fits into
executor memory, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
RocksDB provider before the first start.

After each batch the new counts of the targets that it touched are written. A
count never falls, so the largest one written is the current one. A batch that
is done again after a stop writes the same counts again, which changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.sources.text import parse_link_records
from linkrank.streaming.files import SinkSpec, triggered

COUNT_SCHEMA = "target STRING, lines BIGINT, sources BIGINT"


def running_counts(lines: DataFrame) -> DataFrame:
    """Per target of the streamed link-record lines: how many name it, repeats
    counted, and from how many distinct sources. Both sums are combined before
    the shuffle, so a hub target costs one row per task."""
    links = parse_link_records(lines).where(F.col("dst").isNotNull()).select("src", "dst")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    named = links.select(F.col("dst").alias("target"), one.alias("lines"), none.alias("sources"))
    fresh = links.dropDuplicates(["src", "dst"]).select(F.col("dst").alias("target"), none.alias("lines"), one.alias("sources"))
    return named.unionByName(fresh).groupBy("target").agg(F.sum("lines").alias("lines"), F.sum("sources").alias("sources"))


def start_target_counts(lines: DataFrame, spec: SinkSpec, **trigger) -> StreamingQuery:
    """Count arriving link-record lines; each batch adds a folder of changed
    counts under ``spec.path``."""

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.parquet(f"{spec.path}/batch={batch}/attempt={uuid.uuid4().hex}")

    writer = running_counts(lines).writeStream.outputMode("update").option("checkpointLocation", spec.checkpoint)
    return triggered(writer.foreachBatch(write), **trigger).start()


def target_counts(spark: SparkSession, path: str) -> DataFrame:
    """The current counts ``(target, lines, sources)``."""
    written = spark.read.schema(COUNT_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    return written.groupBy("target").agg(F.max("lines").alias("lines"), F.max("sources").alias("sources"))
