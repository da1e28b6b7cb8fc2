"""Intermediate tables of iterative jobs, kept in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkrank.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a fresh scratch folder and read back: later steps get
    a short plan, and a lost executor costs one step at most."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
