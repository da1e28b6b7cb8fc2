"""File streams in, exactly-once file sinks out.

The jobs on page records do only per-record work (parse, validate, extract)
and append the results to Spark's file sink. The sink records each committed
micro-batch in its own log and the query's checkpoint records how far the
source was read, so a stopped job restarted with the same checkpoint neither
loses nor repeats rows, and nothing written is ever deleted. Links whose page may
arrive later are cleaned by a batch query over the committed rows, which reads
the sink through its log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Stream the parquet files arriving under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Stream one ``{folder}/{name}.parquet`` table file as it is."""
    folder = folder.rstrip("/")
    return read_stream(spark, f"{folder}/{name}.parque[t]", schema, base_path=folder)


@dataclass
class SinkSpec:
    path: str
    checkpoint: str
    partition_by: tuple[str, ...] = ()


def triggered(
    writer: DataStreamWriter,
    name: str | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> DataStreamWriter:
    """Say when a query runs: ``available_now`` processes what has arrived and
    stops, otherwise it keeps running every ``interval``. ``name`` labels the
    query for monitoring and must be unique among active queries."""
    if name:
        writer = writer.queryName(name)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval) if interval else writer


def append_to_files(frame: DataFrame, spec: SinkSpec, **trigger) -> StreamingQuery:
    """Start an append-mode parquet sink; see :func:`triggered`."""
    writer = (
        frame.writeStream.format("parquet")
        .outputMode("append")
        .option("path", spec.path)
        .option("checkpointLocation", spec.checkpoint)
    )
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    return triggered(writer, **trigger).start()
