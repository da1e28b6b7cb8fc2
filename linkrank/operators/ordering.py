"""Positions in a sort order, computed without a whole group in one task.

A window ``row_number() OVER (PARTITION BY run ORDER BY ...)`` sorts every
row of a group in one task. Here the rows are range-partitioned on the group
and sort keys instead, so each task holds one slice of the order; each slice
numbers its own rows, and the position is that local number plus the sizes
of the earlier slices of the same group (a table of one row per slice and
group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.session import scratch_path


def positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column: each row's place within its ``by`` group
    in ``order``. The order must be total (end with a unique key)."""
    spark = df.sparkSession
    keys = [F.col(c) for c in by]
    # without a fixed count, adaptive execution may merge neighbouring slices
    ranged = (
        df.repartitionByRange(partitions, *keys, *order) if partitions else df.repartitionByRange(*keys, *order)
    )
    # the slice a row falls in must not change between the two uses below,
    # so the range-partitioned rows are written once and read back
    path = scratch_path(spark, "ordered")
    ranged.withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    schema = T.StructType([*df.schema.fields, T.StructField("_slice", T.IntegerType())])
    sliced = spark.read.schema(schema).parquet(path)
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *by).orderBy(*order))
    )
    sizes = sliced.groupBy("_slice", *by).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *by, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, ["_slice", *by])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_slice", "_local", "_offset")
    )
